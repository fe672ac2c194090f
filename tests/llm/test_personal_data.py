"""Personal data against Python's regular expressions; all numbers and names are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from cohortmine.llm.personal_data import find_personal_data, run_find_personal_data, running_sums

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str | None) -> list[tuple]:
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and max(map(int, m.group().split("."))) < 256
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), rank, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    pieces = ["a.b", "@", "mail", ".", "-", "_", "+", " ", "(", ")", "1", "22", "007", "255", "256",
              "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "+1 (136) 555-7479",
              "x@y.example.com", "10.0.0.1", "é", "🙂", "\n", "+44 20 7946 0958", "@d.e", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    many = " ".join(f"u{k}@h.example {k % 300}.1.2.3 🙂" for k in range(2500))
    return texts + texts[:5] + [None, "", " ", "no data here", "a@b.c_x@d.e", "1.2.3.4.5.6.7.8", many]


def places(found) -> list[tuple]:
    return [(s["kind"], s["start"], s["stop"]) for s in found if s["kind"] in PATTERNS]


def test_spans_match_python(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)],
                                  "doc_id int, text string, spans string, email string").repartition(4)
    rows = find_personal_data(table).collect()
    assert len(rows) == len(texts) and rows[0]["email"] == "y"
    total = 0
    for row in rows:
        want = base_spans(texts[row["doc_id"]])
        assert places(row["spans"]) == want, texts[row["doc_id"]]
        assert all(s["text"] == row["text"][s["start"]:s["stop"]] for s in row["spans"])
        total += len(want)
    assert total > 5000


def test_checksums_and_context_decide_the_other_kinds(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 AND go", "pay DE88 3704 0044 0532 0130 00 now",
             "GB82WEST12345698765432", "SSN: 536-90-4399", "part 536-90-4399", "ssn 000-90-4399"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [(s["kind"], s["text"]) for s in r["spans"] if s["kind"] not in PATTERNS]
             for r in find_personal_data(table).collect()}
    assert found == {0: [("iban", "DE89 3704 0044 0532 0130 00")], 1: [],
                     2: [("iban", "GB82WEST12345698765432")], 3: [("ssn", "536-90-4399")], 4: [], 5: []}
    plain, told = (spark.createDataFrame([(t,)], "text string")
                   for t in ("of 10.1.1.1 and", "server 10.1.1.1 and"))
    assert (find_personal_data(plain).first()["spans"][0]["score"]
            < find_personal_data(told).first()["spans"][0]["score"])


def test_long_words_take_no_longer_than_their_length(spark):
    words = ["a" * 3_000_000, "1" * 3_000_000, "1." * 1_000_000, "a@" * 1_000_000, "a@b" + ".c" * 500_000,
             "+1" + " " * 2_000_000, "DE11" + "A " * 500_000]
    table = spark.createDataFrame([(w,) for w in words], "text string")
    began = time.monotonic()
    found = [len(r["spans"]) for r in find_personal_data(table).select("spans").collect()]
    assert found[4] == 1 and time.monotonic() - began < 60


def test_running_sums_cross_blocks(spark):
    row = spark.range(1).selectExpr("sequence(1, 2500) AS a", "array(5) AS b").select(
        running_sums(F.col("a")).alias("a"), running_sums(F.col("b")).alias("b")).first()
    assert row["a"] == [k * (k + 1) // 2 for k in range(1, 2501)] and row["b"] == [5]


def test_document_digests(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = run_find_personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = base_spans(texts[row["doc_id"]])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in want) for k in PATTERNS]
