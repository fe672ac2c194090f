"""Remove passages that an earlier document already holds, byte for byte.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts in a
document with a smaller id.  This is the work of a suffix array over all texts;
it is built bucket by bucket, so no machine ever holds more than one bucket, and
what would make a large bucket is spread string by string instead.

* **Sample.**  A difference cover marks text positions so that any two equal
  strings reach marked positions at the same distance.  Here the marks follow
  content: each string of ``min_bytes`` bytes marks its 16-byte gram of smallest
  hash, so equal strings mark the same place, with one mark in about 18 bytes
  where a periodic cover needs one in four or five.
* **Reduce.**  Whole copies of an earlier text are settled by their hash, and marks
  whose gram occurs in no other text need no sorting.
* **Common grams.**  A passage in a large part of all texts would fill one bucket
  with its surroundings.  A sample of texts tells which grams are that common; the
  strings around them meet one by one, by their hashes.
* **Buckets.**  The suffixes around each remaining gram form a bucket.  One run
  of buckets at a time is sorted: by first and last machine word, and between
  them by the rank of the next sampled suffix.  Those ranks are computed first,
  by prefix doubling over the sampled suffixes, so long ties cost no more than
  short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmine.llm.repeats import distinct_documents, shared_items
from cohortmine.llm.text_arrays import map_batches, mix, span_hashes, text_buffer, text_slices
from cohortmine.session import cut_lineage

MIN_BYTES = 50
GRAM = 16
WORD = 8
# Bits of a row key that tell rows with one doc_id apart; the rest is the doc_id.
KEY_BITS = 16
# Suffixes sorted together take about this many bytes of context.
BUCKET_BYTES = 4 << 20
# Contexts of about this many bytes are compared before they are sent on.
CONTEXT_BYTES = 48 << 20
# Grams that about this many texts hold, or more, get no bucket.
MOST_CONTEXTS = 1 << 13
# Common grams are told by this many texts of a sample.
SAMPLED_CONTEXTS = 128
# Strings around common grams are compared in runs of about this many before they are sent on.
STRINGS = 1 << 20


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    n = max(0, len(data) - WORD + 1)
    return np.ndarray((n,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def marked_runs(data: np.ndarray, offsets: np.ndarray, min_bytes: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share a mark: first start, last start, mark and gram hash."""
    none = np.empty(0, np.int64)
    last = len(data) - min_bytes
    if last < 0:
        return none, none, none, np.empty(0, np.uint64)
    words = words_at_every_byte(data)
    grams = mix(words[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
                + mix(words[WORD:]))
    place = np.uint64((1 << int(len(data)).bit_length()) - 1)
    lowest = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, window = 1, min_bytes - GRAM + 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    mark = (lowest & place).astype(np.int64)
    inside = np.ones(last + 1, bool)
    ends = offsets[1:-1, None] - np.arange(1, min_bytes)
    inside[ends[(ends >= 0) & (ends <= last)]] = False
    new = np.ones(last + 1, bool)
    new[1:] = (mark[1:] != mark[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    stops = np.ones(last + 1, bool)
    stops[:-1] = new[1:] | ~inside[1:]
    return starts, np.flatnonzero(stops & inside), mark[starts], grams[mark[starts]]


def text_marks(data: np.ndarray, offsets: np.ndarray, min_bytes: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct gram hashes that the strings of each text mark, and their text numbers."""
    starts, _, _, gram = marked_runs(data, offsets, min_bytes)
    text = np.searchsorted(offsets, starts, side="right") - 1
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[new], text[new]


def pack_place(start: np.ndarray, strings: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Start, number of strings and lead of a context as one number."""
    return (start << 24) | (strings << 12) | lead


def unpack_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers that ``pack_place`` joined."""
    return place >> 24, (place >> 12) & 0xFFF, place & 0xFFF


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Rank of each pair of ranks among all pairs."""
    return np.unique((high << np.uint64(32)) | low, return_inverse=True)[1].astype(np.uint64)


def suffix_names(words: np.ndarray, sampled: np.ndarray, sizes: set[int]) -> dict[int, np.ndarray]:
    """Ranks of the sampled suffixes by their first k words, for each k of ``sizes``.

    ``sampled`` has the positions of the samples, each a word after the one
    before it within a context.  Ranks of doubled length join two known ranks.
    """
    known = {1: np.unique(words[sampled], return_inverse=True)[1].astype(np.uint64)}

    def shifted(ranks, by):
        return np.concatenate([ranks[by:], np.zeros(min(by, len(ranks)), np.uint64)])

    def name(k):
        if k not in known:
            part = 1 << ((k - 1).bit_length() - 1)
            known[k] = _ranks(name(part), shifted(name(k - part), part))
        return known[k]

    return {k: name(k) for k in sizes}


def earlier_copies(context: np.ndarray, bounds: np.ndarray, lead: np.ndarray,
                   strings: np.ndarray, doc: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each string of each context: does a context of a smaller document hold it too?

    Context i is ``context[bounds[i]:bounds[i + 1]]``; ``strings[i]`` strings
    start at its first bytes, and its mark lies ``lead[i]`` bytes in.
    Contexts are ordered by document.
    """
    length = np.diff(bounds)
    words = words_at_every_byte(np.concatenate([context, np.zeros(WORD, np.uint8)]))
    at = np.arange(len(context)) - np.repeat(bounds[:-1] + lead, length)
    sample = at % WORD == 0
    sampled = np.flatnonzero(sample)
    number = np.cumsum(sample) - 1
    whole, rest = divmod(min_bytes, WORD)
    names = suffix_names(words, sampled, {whole, whole - 1})

    row = np.repeat(np.arange(len(strings)), strings)
    first = np.cumsum(strings) - strings
    start = bounds[:-1][row] + np.arange(len(row)) - first[row]
    head = -at[start] % WORD
    next_sample = number[np.minimum(start + head, len(number) - 1)]
    name = np.where(head <= rest, names[whole][next_sample], names[whole - 1][next_sample])
    keys = (words[start], words[start + min_bytes - WORD],
            name * np.uint64(WORD) + head.astype(np.uint64))
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    owner = doc[row][order]
    smallest = owner[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else owner
    found = np.empty(len(order), bool)
    found[order] = owner > smallest
    return found


def _contexts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """The text around each mark that other documents share.

    Equal contexts within a batch are settled there: all but those of the
    smallest document are copies, so only that document's are sent on.  ``place``
    holds start, number of strings and lead of a context; ``doc_id`` is null where
    ``row_key`` holds it.
    """

    def settled(parts: list[tuple[np.ndarray, ...]]) -> dict:
        doc, key, whole, place, length, data = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((doc, whole))
        new = np.ones(len(order), bool)
        new[1:] = whole[order][1:] != whole[order][:-1]
        copy = np.empty(len(order), bool)
        copy[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        bounds = np.concatenate([[0], np.cumsum(np.where(copy, 0, length))]).astype(np.int32)
        return {"row_key": key, "doc_id": pa.array(doc, mask=key >> KEY_BITS == doc),
                "place": place,
                "context": pa.Array.from_buffers(
                    pa.binary(), len(doc), [None, pa.py_buffer(bounds),
                                            pa.py_buffer(data[~np.repeat(copy, length)])])}

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = batch.column("row_key").to_numpy()
        ids = batch.column("doc_id").to_numpy()
        parts, size = [], 0
        for first, end, data, offsets in text_slices(batch.column("text")):
            lists = batch.column("items").slice(first, end - first)
            items = lists.flatten().to_numpy().view(np.uint64)
            if not len(items):
                continue
            starts, stops, mark, gram = marked_runs(data, offsets, min_bytes)
            text = np.searchsorted(offsets, starts, side="right") - 1
            holder = np.repeat(np.arange(end - first), lists.value_lengths().to_numpy())
            keep = np.isin(gram ^ mix(text.astype(np.uint64)),
                           items ^ mix(holder.astype(np.uint64)))
            starts, stops, mark, text = (x[keep] for x in (starts, stops, mark, text))
            lead, length = mark - starts, stops + min_bytes - starts
            whole = span_hashes(data, starts, starts + length) + mix(lead.astype(np.uint64))
            place = pack_place(starts - offsets[text], stops - starts + 1, lead)
            flat = np.arange(length.sum()) + np.repeat(
                starts - (np.cumsum(length) - length), length)
            parts.append((ids[first + text], keys[first + text], whole, place, length,
                          data[flat]))
            size += len(flat)
            if size >= CONTEXT_BYTES:
                yield settled(parts)
                parts, size = [], 0
        if parts:
            yield settled(parts)

    return map_batches(docs, cut, "row_key long, doc_id long, place long, context binary")


def _bucket() -> Column:
    """Bucket of a context: its marked gram; contexts settled already are spread evenly."""
    lead = F.col("place").bitwiseAND(F.lit(0xFFF)).cast("int")
    return F.when(F.octet_length("context") == 0, F.xxhash64("row_key", "place")).otherwise(
        F.xxhash64(F.substring("context", lead + 1, F.lit(GRAM))))


def _copied_spans(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """Byte ranges (row_key, start, stop) that earlier documents hold."""
    names = ["row_key", "start", "stop"]

    def settle(table: pa.Table):
        doc = pc.coalesce(table.column("doc_id"), pc.shift_right(table.column("row_key"), KEY_BITS))
        table = table.drop_columns("doc_id").append_column("doc_id", doc).sort_by("doc_id")
        key, doc, place = (table.column(n).to_numpy() for n in ("row_key", "doc_id", "place"))
        start, strings, lead = unpack_place(place)
        data, bounds = text_buffer(table.column("context"))
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        copy = np.diff(bounds) == 0
        found = np.ones(int(strings.sum()), bool)
        row = np.repeat(np.arange(len(strings)), strings)
        if not copy.all():
            kept = ~copy
            own = np.concatenate([[0], np.cumsum(np.diff(bounds)[kept])])
            found[kept[row]] = earlier_copies(data, own, lead[kept], strings[kept], doc[kept],
                                              min_bytes)
        place = start[row] + np.arange(len(row)) - (np.cumsum(strings) - strings)[row]
        edge = np.ones(len(row) + 1, bool)
        edge[1:-1] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
        edge = np.flatnonzero(edge)
        begin, last = edge[:-1][found[edge[:-1]]], (edge[1:] - 1)[found[edge[:-1]]]
        return pa.RecordBatch.from_arrays(
            [pa.array(key[row[begin]]), pa.array(place[begin]),
             pa.array(place[last] + min_bytes)], names)

    def sort_buckets(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < BUCKET_BYTES:
                continue
            table = pa.Table.from_batches(held)
            bucket = table.column("bucket").to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if cut:
                yield settle(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield settle(pa.Table.from_batches(held))

    # The bucket is worked out on both sides of the shuffle instead of being sent.
    return (contexts.repartition(_bucket()).withColumn("bucket", _bucket())
            .sortWithinPartitions("bucket")
            .mapInArrow(sort_buckets, "row_key long, start long, stop long"))


def common_grams(docs: DataFrame, min_bytes: int, most_contexts: int) -> np.ndarray:
    """Hashes of the marked grams that about ``most_contexts`` texts hold, or more."""
    every = max(1, most_contexts // SAMPLED_CONTEXTS)

    def count(batch):
        for _, _, data, offsets in text_slices(batch.column("text")):
            gram, texts = np.unique(text_marks(data, offsets, min_bytes)[0], return_counts=True)
            yield {"gram": gram.view(np.int64), "texts": texts}

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    found = (map_batches(sample, count, "gram long, texts long").groupBy("gram")
             .agg(F.sum("texts").alias("texts")).filter(F.col("texts") * every >= most_contexts))
    return np.array([r["gram"] for r in found.collect()], np.int64).view(np.uint64)


def _copied_strings(docs: DataFrame, grams: np.ndarray, min_bytes: int) -> DataFrame:
    """Byte ranges (row_key, start, stop) around ``grams`` that earlier documents hold.

    Each string of ``min_bytes`` bytes goes to the partition of its two hashes.  Equal
    strings of a run are settled before that: only those of the smallest document
    are sent to be compared, so a string in all texts has one document per run there.
    """

    def settled(parts: list[tuple[np.ndarray, ...]]) -> dict:
        doc, key, start, x, y = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((doc, y, x))
        new = np.ones(len(order), bool)
        new[1:] = (x[order][1:] != x[order][:-1]) | (y[order][1:] != y[order][:-1])
        copy = np.empty(len(order), bool)
        copy[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        # Copies next to each other make one range, which is dealt out evenly.
        edge = np.ones(len(doc), bool)
        edge[1:] = ~(copy[1:] & copy[:-1] & (key[1:] == key[:-1]) & (start[1:] == start[:-1] + 1))
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(doc)) - 1
        doc, key, copy, begin = doc[first], key[first], copy[first], start[first]
        x = np.where(copy, mix(key.view(np.uint64) ^ mix(begin.view(np.uint64))), x[first])
        return {"x": x.view(np.int64), "y": y[first].view(np.int64), "row_key": key,
                "doc_id": pa.array(doc, mask=key >> KEY_BITS == doc), "start": begin,
                "stop": start[last] + min_bytes, "copy": copy}

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = batch.column("row_key").to_numpy()
        ids = batch.column("doc_id").to_numpy()
        parts, size = [], 0
        for first, _, data, offsets in text_slices(batch.column("text")):
            starts, stops, _, gram = marked_runs(data, offsets, min_bytes)
            common = np.isin(gram, grams)
            starts, strings = starts[common], (stops - starts + 1)[common]
            if not len(starts):
                continue
            start = np.arange(strings.sum()) + np.repeat(
                starts - (np.cumsum(strings) - strings), strings)
            text = np.searchsorted(offsets, start, side="right") - 1
            words = words_at_every_byte(data)
            parts.append((ids[first + text], keys[first + text], start - offsets[text],
                          span_hashes(data, start, start + min_bytes),
                          mix(words[start] * np.uint64(0x9E3779B97F4A7C15)
                              + mix(words[start + min_bytes - WORD]))))
            size += len(start)
            if size >= STRINGS:
                yield settled(parts)
                parts, size = [], 0
        if parts:
            yield settled(parts)

    strings = map_batches(docs.select("row_key", "doc_id", "text"), cut,
                          "x long, y long, row_key long, doc_id long, start long, stop long, "
                          "copy boolean")
    doc = F.coalesce("doc_id", F.shiftright("row_key", KEY_BITS))
    first = F.min(F.when(~F.col("copy"), doc)).over(Window.partitionBy("x", "y"))
    return (strings.withColumn("first", first).filter(F.col("copy") | (doc > F.col("first")))
            .select("row_key", "start", "stop"))


def _row_key() -> Column:
    """A number for each (doc_id, text): short for ordinary ids, so it packs well."""
    packed = F.shiftleft("doc_id", KEY_BITS) + F.pmod(F.xxhash64("text"), F.lit(1 << KEY_BITS))
    return F.when(F.abs("doc_id") < 1 << 46, packed).otherwise(F.xxhash64("doc_id", "text"))


def _whole_copies(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Rows whose whole text an earlier document has, as spans (row_key, start, stop)."""
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        "row_key", "doc_id", F.xxhash64("text").alias("x"),
        F.crc32(F.col("text").cast("binary")).alias("y"),
        F.octet_length("text").cast("long").alias("stop"))
    first = (texts.groupBy("x", "y", "stop")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .filter("first < last").drop("last"))
    return (texts.join(first, ["x", "y", "stop"]).filter("doc_id > first")
            .select("row_key", F.lit(0).cast("long").alias("start"), "stop").distinct())


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES,
                             most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Texts of ``docs (doc_id, text)`` without what documents of smaller id hold.

    Returns doc_id, n_bytes, kept (the remaining UTF-8 bytes) and removed, the
    maximal removed runs as an array of (start, stop) byte offsets.  Judged on the
    input, not on what is left.  A null text counts as empty; texts shorter than
    ``min_bytes`` stay whole; rows with one doc_id do not remove each other's
    passages; rows without a doc_id are left out and other columns are ignored.
    ``most_contexts`` bounds the buckets and does not change the result.
    """
    if not GRAM + 2 * WORD <= min_bytes < 1 << 12:
        raise ValueError(f"min_bytes must lie between {GRAM + 2 * WORD} and {(1 << 12) - 1}")
    docs = distinct_documents(docs).withColumn("row_key", _row_key())
    copies = cut_lineage(_whole_copies(docs, min_bytes), "copies")
    fresh = docs.join(copies, "row_key", "left_anti")

    common = common_grams(fresh, min_bytes, most_contexts)

    def marks(data, offsets):
        gram, text = text_marks(data, offsets, min_bytes)
        rare = ~np.isin(gram, common)
        return gram[rare], text[rare]

    shared = (shared_items(fresh.select(F.col("row_key").alias("doc_id"), "text"), marks)
              .groupBy(F.col("doc_id").alias("row_key"))
              .agg(F.collect_list("item").alias("items")))
    # Every join keeps all texts on its left side, so Spark shuffles them once for all.
    marked = docs.join(shared, "row_key", "left").withColumn(
        "items", F.coalesce("items", F.array().cast("array<long>")))
    spans = _copied_spans(_contexts(marked, min_bytes), min_bytes)
    if len(common):
        spans = spans.union(_copied_strings(docs, common, min_bytes))
    spans = spans.union(copies).groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def strip(batch):
        data, offsets = text_buffer(batch.column("text"))
        kept, removed = [], []
        for first, last, spans in zip(offsets[:-1], offsets[1:], batch.column("spans").to_pylist()):
            text, merged = data[first:last], []
            for span in spans or ():
                if merged and span["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["stop"])
                else:
                    merged.append([span["start"], span["stop"]])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in merged])
        yield {"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets),
               "kept": pa.array(kept, pa.binary()),
               "removed": pa.array(removed, pa.list_(pa.struct(
                   [("start", pa.int64()), ("stop", pa.int64())])))}

    joined = docs.join(spans, "row_key", "left").select("doc_id", "text", "spans")
    return map_batches(joined, strip, "doc_id long, n_bytes long, kept binary, "
                                      "removed array<struct<start:long,stop:long>>")


def run_remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from each document of the whole table.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, the lower-case
    hex SHA-256 of the remaining bytes.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
