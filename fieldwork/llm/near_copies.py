"""Groups of near copies by consistent weighted sampling.

Documents are weighted sets of five-word shingles: how often a shingle occurs
in the text, times a mild inverse document frequency counted over the whole
corpus. Improved consistent weighted sampling draws samples that two sets
share with a probability equal to their weighted Jaccard similarity. Bands of
samples bring likely pairs together; the exact similarity decides.

A set can only reach the wanted similarity with another if that share of its
weight lies in shingles that other documents hold too. The counts tell, so
only such documents are sampled and compared.

Many documents may each be fairly close to one original without being near
copies of each other. Comparing all of them would take the square of their
number. Instead one leader of each bucket is compared with the rest, and what
sets a document apart from the leader files it anew. For x and y in a bucket
led by L let N be the weight a document has above L, M what it lacks of L, and
t the least similarity. x and y reach t only if the weight that both have above
L is at least

    (t N(x) + M(x) - (1 - t) |L|  -  t (M(y) - N(y))) / (1 + t)

and the same with x and y swapped. A document that L does not link is thus
filed under its rarer new shingles only: the most frequent ones are left out as
long as their weight is below this bound. Pairs that meet nowhere any more need
no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.batches import free_name
from fieldwork.llm.components import components, settled
from fieldwork.llm.exchange import LEAST_ID, ask, deal, in_key_order, pack, row_key
from fieldwork.llm.textbytes import _STEP, lowered, mix, shingles_of, slices, text_buffer, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
BAND_SAMPLES = 4
# Shingles sampled at a time, few enough to stay in a processor's cache.
SAMPLED_AT_ONCE = 1 << 14
# How much more a shingle of one document weighs than one that all documents hold.
RARE_BONUS = 0.1
# Pairs that one copy of a set serves, and how fast the leaders of a bucket multiply.
PAIRS_PER_COPY = 256
MORE_LEADERS = 4
KEY_BYTES = 6


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text: text index, hash and count, ordered by both.

    A text of one to four words is one shingle.
    """
    found = words(data, offsets)
    code, row = shingles_of(found, len(offsets) - 1, SHINGLE_WORDS)
    order = np.lexsort((code, row))
    code, row = code[order], row[order]
    fresh = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (row[1:] != row[:-1])][:len(code)])
    return row[fresh], code[fresh], np.diff(np.r_[fresh, len(code)])


def _log_uniforms(bits: np.ndarray) -> np.ndarray:
    """Logarithm of the product of two uniform numbers made of 64 bits."""
    a = (bits >> np.uint64(40)).astype(np.float32) + np.float32(0.5)
    b = (bits >> np.uint64(16) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)
    return np.log(a) + np.log(b) - np.float32(2 * 24 * np.log(2))


def samples(first: np.ndarray, code: np.ndarray, weight: np.ndarray, number: int) -> np.ndarray:
    """Sample ``number`` of every set; sets begin at ``first``."""
    bits = mix(code + np.uint64((number + 1) * int(_STEP) % 2**64))
    more = mix(bits)
    r = -_log_uniforms(bits)
    c = np.log(-_log_uniforms(more))
    shift = (bits & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
    level = np.floor(np.log(weight) / r + shift)
    rank = c - r * (level - shift) - r
    size = np.diff(np.r_[first, len(code)])
    lowest = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), size))
    chosen = lowest[np.searchsorted(lowest, first)]
    return mix(code[chosen] ^ level[chosen].astype(np.int64).astype(np.uint64) * _STEP)


def _bands(first: np.ndarray, code: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One hash per set and band, each of ``BAND_SAMPLES`` samples."""
    bands = np.zeros((len(first), BANDS), np.uint64)
    for k in range(BANDS * BAND_SAMPLES):
        bands[:, k // BAND_SAMPLES] = mix(bands[:, k // BAND_SAMPLES] * _STEP + samples(first, code, weight, k))
    return bands


def _signatures(docs: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    """Per row: its number, row_id and doc_id, and for possible near copies the
    hash of the set. One of a block's rows with equal sets also carries the bands, the weighted shingles that other documents hold too, and the
    weight ``own`` of those that none does."""
    dealt = deal(docs, id_col, text_col)
    span = np.log2(max(dealt.count, 2))

    def sets_of(table: pa.Table):
        data, offsets = text_buffer(lowered(table["text"]))
        for a, b in slices(offsets):
            yield a, *shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])

    def cut(codes: np.ndarray) -> np.ndarray:
        return codes & ~np.uint64((1 << 8 * (8 - KEY_BYTES)) - 1)

    def keys_of(table: pa.Table):
        return np.unique(np.concatenate([cut(code) for _, _, code, _ in sets_of(table)] or [np.zeros(0, np.uint64)]), return_counts=True)

    def held_by(n: np.ndarray, first: np.ndarray, key: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(4 * np.log2(np.add.reduceat(n, first))), 255).astype(np.uint8)[key]

    def sign(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = keys_of(table)
        held = in_key_order(answers)
        ids = table["doc_id"].to_numpy()
        number = (key[0].as_py() << 32) + np.arange(len(ids))
        out = {"number": number, "row_id": table["row_id"].to_numpy(), "doc_id": ids, "same": [None] * len(ids), "bands": [None] * len(ids), "codes": [None] * len(ids), "weights": [None] * len(ids), "own": [None] * len(ids)}
        for a, row, code, count in sets_of(table):
            if not len(code):
                continue
            level = held[np.searchsorted(keys, cut(code))]
            weight = (count * (1 + RARE_BONUS * np.maximum(1 - level / 4 / span, 0))).astype(np.float32)
            shared = np.bincount(row, weight * (level > 0))
            maybe = shared >= (least - 1e-6) * np.bincount(row, weight)
            mine = maybe[row]
            row, code, weight, count, known = row[mine], code[mine], weight[mine], count[mine], level[mine] > 0
            if not len(row):
                continue
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            ends = np.r_[first[1:], len(row)]
            same, at = np.add.reduceat(mix(code ^ mix(count.astype(np.uint64))), first).view(np.int64), a + row[first]
            # Of equal sets, the document with the smallest id carries the set.
            order = np.lexsort((ids[at], same))
            carrier = np.sort(order[np.r_[True, same[order][1:] != same[order][:-1]]])
            for i, hash_of_set in zip(at.tolist(), same.tolist()):
                out["same"][i] = hash_of_set
            group = np.cumsum(ends[carrier] - first[carrier]) // SAMPLED_AT_ONCE
            for part in np.split(carrier, np.flatnonzero(np.diff(group)) + 1):
                held_in = np.concatenate([np.arange(lo, hi) for lo, hi in zip(first[part], ends[part])])
                starts = np.cumsum(ends[part] - first[part]) - (ends[part] - first[part])
                bands = _bands(starts, code[held_in], weight[held_in])
                for i, lo, hi, band in zip(at[part], first[part], ends[part], bands.view(np.int64)):
                    others = known[lo:hi]
                    out["bands"][i], out["own"][i] = band, float(weight[lo:hi][~others].sum(dtype=float))
                    out["codes"][i], out["weights"][i] = pack(code[lo:hi][others]), pack(weight[lo:hi][others])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.float64()]
        return pa.table([pa.array(v, kind) for v, kind in zip(out.values(), kinds)], names=list(out))

    return dealt.by_block().cogroup(ask(dealt, keys_of, held_by, KEY_BYTES).groupBy("block")).applyInArrow(
        sign, "number long, row_id long, doc_id long, same long, bands array<long>, codes binary, weights binary, own double")


def _compared(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b), whether their sets reach the similarity and, where
    ``refer`` is set, what sets b apart from a.

    ``fresh`` has a key for every shingle that b holds more of than a and
    ``above`` how much more, ``excess`` is t N + M - (1 - t) |a| and ``gap`` is
    M - N (see the module's description).
    Many pairs may share the same a: its set is then copied to several tasks.
    """
    sets = signed.filter("codes is not null")
    copies = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_PER_COPY).cast("int").alias("copies"))
    salted = pairs.join(copies, "a").select("a", "b", "refer", F.pmod(F.xxhash64("b"), F.col("copies")).cast("int").alias("copy"))
    left = (sets.select(F.col("number").alias("a"), F.col("codes").alias("codes_a"), F.col("weights").alias("weights_a"), F.col("own").alias("own_a"))
            .join(copies, "a").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    right = sets.select(F.col("number").alias("b"), F.col("codes").alias("codes_b"), F.col("weights").alias("weights_b"), F.col("own").alias("own_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, fresh, above, excess, gap = [], [], [], [], []
            for a, refer, ca, wa, own_a, cb, wb, own_b in zip(*(batch.column(c) for c in (
                    "a", "refer", "codes_a", "weights_a", "own_a", "codes_b", "weights_b", "own_b"))):
                ca, cb = np.frombuffer(ca.as_buffer(), np.uint64), np.frombuffer(cb.as_buffer(), np.uint64)
                wa, wb = np.frombuffer(wa.as_buffer(), np.float32), np.frombuffer(wb.as_buffer(), np.float32)
                at = np.minimum(np.searchsorted(ca, cb), len(ca) - 1)
                held = np.where(ca[at] == cb, wa[at], np.float32(0))
                shared = np.minimum(held, wb).sum(dtype=float)
                size_a = wa.sum(dtype=float) + own_a.as_py()
                more, lacks = wb.sum(dtype=float) + own_b.as_py() - shared, size_a - shared
                linked.append(bool(shared >= (least - 1e-6) * (size_a + more)))
                # A little less than exact, so that rounding excludes no pair.
                excess.append(least * more + lacks - (1 - least + 1e-5) * size_a)
                gap.append(lacks - more)
                new = wb > held if refer.as_py() else np.zeros(len(wb), bool)
                fresh.append(mix(cb[new] + mix(np.array([a.as_py()]).view(np.uint64))).view(np.int64))
                above.append((wb - held)[new])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), batch.column("refer"), pa.array(linked, pa.bool_()),
                 pa.array(fresh, pa.list_(pa.int64())), pa.array(above, pa.list_(pa.float32())), pa.array(excess, pa.float64()), pa.array(gap, pa.float64())],
                names=["a", "b", "refer", "linked", "fresh", "above", "excess", "gap"])

    joined = salted.join(right, "b").join(left, ["a", "copy"])
    return joined.select("a", "b", "refer", "codes_a", "weights_a", "own_a", "codes_b", "weights_b", "own_b").mapInArrow(
        compare, "a long, b long, refer boolean, linked boolean, fresh array<long>, above array<float>, excess double, gap double")


def _filed_anew(compared: DataFrame, least: float) -> DataFrame:
    """Finer buckets of the documents compared with a leader: one per new
    shingle that can decide, and one for those that may be linked without any."""
    compared = compared.filter("refer")
    reach = compared.groupBy("a").agg(F.max("gap").alias("widest"), F.min(F.when(~F.col("linked"), F.col("excess"))).alias("nearest"))
    bound = F.greatest(F.col("excess") - least * F.col("widest"), F.when(F.col("linked"), F.col("nearest") - least * F.col("gap")))
    bound = compared.join(reach.filter("nearest is not null"), "a").select("a", F.col("b").alias("node"), "fresh", "above", (bound / (1 + least)).alias("bound"))
    keys = bound.select("a", "node", "bound", F.inline(F.arrays_zip("fresh", "above"))).withColumnRenamed("fresh", "bucket")
    common = Window.partitionBy("a", "node").orderBy(F.desc("n"), "bucket")
    deciding = (keys.join(keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket")
                .withColumn("left_out", F.sum("above").over(common)).filter("left_out >= bound"))
    return deciding.select("bucket", "node").union(bound.filter("bound <= 0").select(F.xxhash64("a").alias("bucket"), "node"))


def _firsts(docs: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    """One row per document: row_id, doc_id and ``first``, the doc_id and row_id
    of the first document of its class; null for one that is alone.

    Equal sets count as one document. In every bucket of a band one leader is
    compared with all others. Where that leaves several classes, the documents
    are filed anew by what sets them apart from the leader, and each finer
    bucket gets more leaders, until every bucket is one class or all its pairs
    across classes are settled. A set is known by the number of a row that
    carries it, as ids may be repeated or null.
    """
    signed = settled(_signatures(docs, id_col, text_col, least), "near-copies")
    carrier = F.when(F.col("bands").isNotNull(), F.col("number"))
    single = signed.filter("same is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "row_id")).alias("first"), F.min(carrier).alias("node"), F.min_by("bands", carrier).alias("bands"))
    single = settled(single, "near-copy-sets")
    pool = single.select("node", F.posexplode("bands").alias("band", "code")).select(F.xxhash64("band", "code").alias("bucket"), "node")
    classes, leaders = single.select("node", F.col("node").alias("class")), 1
    while True:
        pool = settled(pool, "near-copy-buckets")
        # Copies meet in most bands; of buckets with the same members one is enough.
        crowds = pool.join(classes, "node").groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("class").alias("lo"), F.max("class").alias("hi"), F.bit_xor(F.xxhash64("node")).alias("members")
        ).filter("lo != hi").groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
        pool = settled(pool.join(crowds, "bucket").join(classes, "node"), "near-copy-crowds")
        if pool.isEmpty():
            break
        # An original meets more of its copies than they meet each other, so it leads.
        met = pool.groupBy("node").agg(F.sum("n").alias("met"))
        order = Window.partitionBy("bucket").orderBy(F.desc("met"), "node")
        lead = pool.join(met, "node").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leaders).select(
            "bucket", F.col("node").alias("a"), F.col("class").alias("class_a"), ((F.col("place") == 1) & (F.col("n") > leaders + 1)).alias("refer"))
        pairs = (pool.join(lead, "bucket").filter("node != a and (refer or class != class_a)")
                 .groupBy("a", F.col("node").alias("b")).agg(F.max("refer").alias("refer")))
        compared = settled(_compared(settled(pairs, "near-copy-pairs"), signed, least), "near-copy-links")
        links = (compared.filter("linked").select("a", "b")
                 .join(classes.withColumnsRenamed({"node": "a", "class": "class_a"}), "a")
                 .join(classes.withColumnsRenamed({"node": "b", "class": "class_b"}), "b")
                 .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
        merged = components(links).withColumnsRenamed({"node": "class", "component": "up"})
        classes = settled(classes.join(merged, "class", "left").select("node", F.coalesce("up", "class").alias("class")), "near-copy-classes")
        pool = _filed_anew(compared, least)
        leaders *= MORE_LEADERS
    members = single.select("same", "node", "first").join(classes, "node")
    firsts = members.groupBy("class").agg(F.min("first").alias("first"))
    return signed.select("row_id", "doc_id", "same").join(members.select("same", "class").join(firsts, "class"), "same", "left").select("row_id", "doc_id", "first")


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest id of the
    documents that a chain of near copies links to it.

    Documents without words are alone in their class; a null id counts as the
    smallest.
    """
    real = lambda c: F.when(c != LEAST_ID, c)
    return _firsts(docs, id_col, text_col, least).select(
        real(F.col("doc_id")).alias("doc_id"), real(F.coalesce("first.doc_id", "doc_id")).alias("class_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The first document of each class, that with the smallest id, with all
    its columns. Rows that repeat both id and text stay once; rows with neither
    id nor words all stay.
    """
    rows = _firsts(docs, id_col, text_col, least).filter(F.col("first").isNotNull() | (F.col("doc_id") != LEAST_ID))
    marks = (rows.groupBy("row_id").agg(F.count("*").alias("n"), F.max(F.coalesce(F.col("first.row_id") != F.col("row_id"), F.lit(False))).alias("goes"))
             .filter("goes or n > 1"))
    row = free_name(docs, "row")
    marks = settled(marks, "near-copy-marks").withColumnRenamed("row_id", row)
    keyed = docs.withColumn(row, row_key(id_col, text_col))
    once = keyed.join(marks.select(row), row, "left_anti")
    repeated = keyed.join(marks.filter("not goes").select(row), row, "left_semi").dropDuplicates([row])
    return once.union(repeated).select(docs.columns)
