"""Corpus jobs against plain Python on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from glob import glob

import pytest
from pyspark.sql import functions as F

from cohortmine.llm import (decontamination, jaccard_join, language_id, mixing, quality_rules,
                            repeated_passages, sharding, token_counts, toxicity, warc)
from cohortmine.llm.running_totals import hash_key, running_total
from cohortmine.session import checkpoint_root, output_path

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, shingles string, row_key int"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, odd bytes, short, blank and missing texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c d", "a b c d e",
                               "漢字 ñandú 🙂 " * 9, "x" * 5000, passage]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(6, 150))
        texts += [" ".join(words)] * rng.randint(1, 3)
        for _ in range(3):
            edited = list(words)
            edited[rng.randrange(len(words))] = "CHANGED"
            texts.append(" ".join(edited))
        texts.append(" ".join(words[:5]) + "\n" + passage + "\n" + words[-1])
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that clash with names used inside the jobs are ignored.
    rows = [(k * 3, t, "en" if k % 5 else None, f"s{k % 4}" if k % 7 else None, "x", 1)
            for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def shingles(text: str | None) -> frozenset:
    folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(WORD, folded)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))
                     ) if words else frozenset()


def test_similar_documents_match_all_pairs(docs, texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    low = min(component[a], component[b])
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.link_similar_documents(docs).collect()}
    assert found == {k: (len(sets[k]), component[k]) for k in sets}


def test_one_row_of_each_similar_group_stays(spark):
    first, second = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    rows = [(7, first), (7, first), (None, first), (5, first + " end"), (None, second),
            (None, second), (9, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = jaccard_join.keep_one_of_similar(table).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, first + " end"), (None, second), (9, None), (None, "")], key=str)


def test_sets_link_from_needed_overlap_on():
    for n in range(1, 40):
        for m in range(1, 40):
            links = [o for o in range(1, min(n, m) + 1) if 100 * o >= 80 * (n + m - o)]
            assert (m in jaccard_join.partner_sizes(n)) == bool(links)
            if links:
                assert jaccard_join.needed_overlap(n, m) == min(links)


@pytest.mark.parametrize("most_contexts", [repeated_passages.MOST_CONTEXTS, 12, 1])
def test_passages_of_earlier_documents_go(docs, texts, most_contexts):
    first: dict[bytes, int] = {}
    coded = {k: (texts[k] or "").encode() for k in sorted(texts)}
    for k, data in coded.items():
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], k)
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(
        docs, most_contexts=most_contexts).collect()}
    assert len(found) == len(texts)
    for k, data in coded.items():
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < k
                for q in range(p, p + 50)}
        assert bytes(found[k]["kept"]) == bytes(c for i, c in enumerate(data) if i not in gone)
        assert sum(s["stop"] - s["start"] for s in found[k]["removed"]) == len(gone)


def test_a_common_passage_fills_no_bucket(spark, monkeypatch):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=120))
    table = spark.createDataFrame(
        [(k, "".join(rng.choices("ijklmnop ", k=90)) + passage) for k in range(300)],
        "doc_id long, text string")
    buckets, contexts = [], repeated_passages._contexts

    def seen(*args):
        found = contexts(*args)
        buckets.extend(found.filter("octet_length(context) > 0")
                       .groupBy(repeated_passages._bucket()).count().collect())
        return found

    monkeypatch.setattr(repeated_passages, "_contexts", seen)
    found = repeated_passages.remove_repeated_passages(table, most_contexts=100).collect()
    assert max((r["count"] for r in buckets), default=0) < 100
    # Beside the passage, a few own bytes can match those of an earlier text by chance.
    assert all(len(r["kept"]) == 210 if r["doc_id"] == 0 else 80 < len(r["kept"]) <= 90
               for r in found)


def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>a <|endoftext|>", "aaaaaaaaa", "it's  12 !!\r\n\n x", "\x00"]
    assert token_counts.MergeCounter(path).count(odd) == [
        len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    for row in token_counts.count_tokens(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())
        assert row["over_limit"] == (row["n_tokens"] > 1024)


def test_quality_statistics_match_plain_counts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], quality_rules.TOKENIZER)
    for row in quality_rules.judge_quality(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
                    for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert tuple(row[1:6]) == (len(words), sum(map(len, words)),
                                   sum(c in "#*$%&|<>" for c in text),
                                   len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_leaked_items_are_found_in_long_texts(spark, docs, texts):
    items = spark.createDataFrame(
        [(1, made_up_texts()[9], "x"), (2, "never seen words of a benchmark item", "x"),
         (3, None, "x"), (4, "", "x")], "item_id long, text string, doc_id string")
    found = {(r["doc_id"], r["item_id"])
             for r in decontamination.find_leaked_items(docs, items).collect()}
    wanted = shingles(made_up_texts()[9])
    assert found == {(k, 1) for k, t in texts.items()
                     if 100 * len(wanted & shingles(t)) >= 80 * len(wanted)}
    assert len(found) > 10


def test_languages_and_toxicity_are_learned(spark):
    rng = random.Random(3)
    words = {"aa": ["bado", "kiru", "melo", "tasi"], "bb": ["xoth", "grun", "welz", "pfad"]}
    rows = [(k, " ".join(rng.choices(words[lang], k=30)) + (" nastyword" if k % 3 == 0 else ""),
             lang, int(k % 3 == 0)) for k in range(400) for lang in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame(rows + [(900, None, "aa", None), (901, "12 !", None, None)],
                                  "doc_id long, text string, lang string, toxic int")
    truth = {r[0]: r for r in rows}
    found = language_id.identify_languages(
        table, language_id.train_language_classifier(table)).collect()
    assert all(r["lang_pred"] == truth[r["doc_id"]][2] for r in found if r["doc_id"] < 900)
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert 50 < sum(r["held_out"] for r in found) < 150
    scored = toxicity.score_toxicity(table, toxicity.train_toxicity_model(
        table, table.select("doc_id", "toxic"))).collect()
    assert all(r["predicted"] == truth[r["doc_id"]][3] for r in scored if r["doc_id"] < 900)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_texts_in_no_known_language_go(spark):
    # Languages, noise and the unlabelled language are made up for this test.
    rng = random.Random(8)
    parts = {"aa": "ba do ki ru me lo ta si", "bb": "xoth grun welz pfad schi nock",
             "cc": "eau oux ien que lle ais", "dd": "ing the and wh ough tion",
             None: "yyk pii vää hyö kkä uoj"}

    def text(lang, words):
        return " ".join("".join(rng.choices(parts[lang].split(), k=rng.randint(1, 3)))
                        for _ in range(words))

    labelled = [(None if k % 50 == 0 else k, text(lang, 4 if k % 10 == 0 else 60), lang)
                for k, lang in enumerate(["aa", "bb", "cc", "dd"] * 100)]
    noise = [(None if k % 5 == 0 else 1000 + k, " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)), None)
        for k in range(40)]
    foreign = [(2000 + k, text(None, 60), None) for k in range(40)]
    table = spark.createDataFrame(labelled + noise + foreign + [(3000, "12 !", None)],
                                  "doc_id long, text string, lang string")
    kept = {r["text"] for r in language_id.keep_identified(table).collect()}
    assert sum(r[1] in kept for r in labelled) >= 398
    assert sum(r[1] in kept for r in noise) <= 2
    assert sum(r[1] in kept for r in foreign) <= 2
    assert "12 !" not in kept


def test_archives_give_every_page_back(spark, docs, texts):
    pages = docs.selectExpr("doc_id page_id", "lang url", "text html", "source refers_to")
    folder = output_path(spark, "test_archives")
    found = {r["page_id"]: r for r in warc.archive_pages(pages, folder).collect()}
    first: dict[bytes, int] = {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        known = first.setdefault(data, k) if len(data) >= 100 else k
        assert tuple(found[k]) == (k, len(data), hashlib.sha256(data).hexdigest(),
                                   "response" if known == k else "revisit",
                                   None if known == k else known)
    assert len(first) < len(found) == len(texts)


def test_long_pages_are_read_in_small_pieces(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 7)
    monkeypatch.setattr(warc, "READ_BYTES", 1 << 20)
    # Made-up pages of 60 KB that hardly compress, one of 3 MB, and a page landed twice.
    table = spark.range(120, numPartitions=2).selectExpr(
        "id page_id", "'u' url", "array_join(transform(sequence(1, if(id = 5, 48000, 940)), "
        "k -> sha2(concat(id, ':', k), 256)), '') html")
    table = table.unionByName(table.filter("page_id = 7"))
    folder = output_path(spark, "long_pages")
    addresses = spark.createDataFrame(warc.write_archives(table, folder).collect(), warc.ADDRESS)
    assert addresses.groupBy("archive").count().filter("count > 7").count() == 0
    records = warc.read_records(addresses, folder)
    assert records.rdd.getNumPartitions() >= 10
    tasks = records.selectExpr("spark_partition_id() task", "octet_length(payload) size").groupBy(
        "task").sum("size").collect()
    assert len(tasks) >= 5 and len({r["task"] for r in tasks}) == len(tasks)
    assert records.filter("record_type = 'response'").count() == 121
    assert records.join(table, "page_id").filter(
        "record_type = 'response' AND decode(payload, 'utf-8') <> html").count() == 0


def test_mix_follows_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, mixing.mix_sources(docs.repartition(2)).collect()), key=str)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, texts[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    for name, words in target.items():
        assert taken[name] == pytest.approx(words, rel=0.05)


def test_applied_mix_takes_rows_without_ids_and_no_blank_texts(spark):
    rows = [(None if k % 2 else k, f"word{k} " * 20, "s") for k in range(40)]
    odd = [(None, None, "s"), (None, "", "s"), (100, " \n", "s"), (101, None, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, source string")
    found = mixing.apply_mix(table).collect()
    # A single source is taken once as a whole.
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)],
                                  "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 170 * 2 / 3, None: 170 / 3})


def test_shards_are_even_gapless_and_keep_copies_together(docs, texts):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == len(texts)
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
    assert max(loads.values()) - min(loads.values()) <= max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 2


def test_running_totals_do_not_pass_through_the_driver(spark):
    rows = spark.range(2000).select(F.col("id").alias("row"), (F.col("id") % 3).alias("kind"),
                                    (F.col("id") % 11).alias("size"), hash_key("id").alias("order"))
    found = running_total(rows, ["kind"], "order", "size", "ahead", ["row"])
    ahead = Counter()
    for r in sorted(found.collect(), key=lambda r: r["order"]):
        assert r["ahead"] == ahead[r["kind"]]
        ahead[r["kind"]] += r["size"]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_texts_stored_for_learning_are_deleted(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 20)
    rows = [(k, f"{'one' if k % 2 else 'otro'} text {k}", "ab"[k % 2]) for k in range(200)]
    folders = f"{checkpoint_root(spark)}/labelled-texts-*"
    before = set(glob(folders))
    classifier = language_id.train_language_classifier(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert classifier.learned > 40 and set(glob(folders)) == before


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    path = os.environ["TOKENIZER_DIR"]
    pages = none.selectExpr("doc_id page_id", "lang url", "text html")
    labels = none.selectExpr("doc_id", "row_key toxic")
    results = [
        jaccard_join.link_similar_documents(none),
        repeated_passages.remove_repeated_passages(none),
        token_counts.count_tokens(none, os.path.join(path, token_counts.TOKENIZER)),
        quality_rules.judge_quality(none, os.path.join(path, quality_rules.TOKENIZER)),
        decontamination.find_leaked_items(none, none.selectExpr("doc_id item_id", "text")),
        language_id.identify_languages(none, language_id.train_language_classifier(none)),
        toxicity.score_toxicity(none, toxicity.train_toxicity_model(none, labels)),
        warc.archive_pages(pages, output_path(spark, "no_archives")),
        mixing.mix_sources(none), sharding.assign_shards(none)]
    assert [r.count() for r in results] == [0] * len(results)
