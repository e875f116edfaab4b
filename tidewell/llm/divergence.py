"""How far the word use of each source is from its language's and from other sources'.

For every group of documents (a language and a source), word shares are compared by a
symmetric chi-square term, in whole numbers throughout:

* with each other source of the language, summed over all terms of the language;
* with the language as a whole, for the terms that stand out most in the group.

A term stands out more the more often the group uses it and the less often the
language does.  So those that stand out most are found among the terms with fewer
than ``top`` others that are at least as frequent in the group, at most as frequent in
the language and earlier in the alphabet (a skyband).  Each task keeps only the
skyband of its terms, the skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.frames import SCAN_BYTES, map_texts, pick, text_bytes, written

MIN_DOCUMENTS = 10
TOP = 10
SHARE_UNIT = 1_000_000_000
# Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000
# Terms whose shares one task compares at once, and how many tasks merge a group's skybands first.
PAIR_TERMS = 4096
MERGERS = 16

# Letters and non-ASCII characters make terms, A-Z in lower case; all else parts them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _term_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded part of it at a time."""
    text = text.translate(TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SCAN_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(documents: DataFrame) -> DataFrame:
    """Uses of each term and documents with it: partial counts by ``lang, source, term``."""
    schema = "lang string, source string, term string, uses long, documents long"

    def columns(held: dict) -> dict:
        rows = {name: [] for name in ("lang", "source", "term", "uses", "documents")}
        for (lang, source), (uses, documents) in held.items():
            rows["lang"] += [lang] * len(uses)
            rows["source"] += [source] * len(uses)
            rows["term"] += uses.keys()
            rows["uses"] += uses.values()
            rows["documents"] += [documents[term] for term in uses]
        return rows | {"term": pa.array(rows["term"], pa.binary()).cast(pa.string())}

    def count(batch):
        held, size = {}, 0
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      text_bytes(batch.column(2))):
            uses, documents = held.setdefault((lang, source), (Counter(), Counter()))
            before, seen = len(uses), set()
            for terms in _term_pieces(text):
                uses.update(terms)
                seen.update(terms)
            documents.update(seen)
            size += len(uses) - before
            if size > HELD_TERMS:
                yield columns(held)
                held, size = {}, 0
        yield columns(held)

    return map_texts(documents.select("lang", "source", "text"), schema, count)


def _share(uses: Column, total: Column) -> Column:
    """A term's smoothed share of ``total``, in billionths, rounded down, plus one."""
    # Decimals keep the product exact for any count.
    scaled = (uses + 2).cast("decimal(19,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def skyband(groups: np.ndarray, uses: np.ndarray, everywhere: np.ndarray, terms: np.ndarray,
            k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others of their group dominate.

    One term dominates another if it is used at least as often in the group, at most as
    often everywhere, and comes earlier (``terms`` holds places in the alphabet).
    """
    order = np.lexsort((terms, everywhere, -uses, groups))
    # Among terms with the same two counts, only the first k can stay.
    same = np.ones(len(order), bool)
    for column in (groups, uses, everywhere):
        same[1:] &= column[order][1:] == column[order][:-1]
    same[:1] = False
    places = np.arange(len(order))
    order = order[places - np.maximum.accumulate(np.where(same, 0, places)) < k]
    kept = []
    bounds = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        # Whatever dominates a term comes before it in this order, and k of them are in the skyband.
        own = np.empty((2, end - start), np.int64)
        size = 0
        for i in order[start:end]:
            if np.count_nonzero((own[0, :size] <= everywhere[i]) & (own[1, :size] < terms[i])) < k:
                own[:, size] = everywhere[i], terms[i]
                size += 1
                kept.append(i)
    return np.array(kept, np.int64)


def _skyband_rows(table: pa.Table, k: int) -> pa.Table:
    """The rows of ``lang, source, term, uses, everywhere, ...`` in their group's skyband."""
    if not table.num_rows:
        return table
    groups = np.zeros(table.num_rows, np.int64)
    for name in ("lang", "source"):
        codes = table[name].combine_chunks().dictionary_encode()
        groups = groups * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    # Order of the UTF-8 bytes.
    terms = np.empty(table.num_rows, np.int64)
    terms[pc.sort_indices(table["term"].cast(pa.binary())).to_numpy()] = np.arange(table.num_rows)
    return table.take(pa.array(skyband(groups, table["uses"].to_numpy(), table["everywhere"].to_numpy(), terms, k)))


def _standing_out(shares: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each group by distance from the language's share."""
    columns = ["lang", "source", "term", "uses", "everywhere", "p", "q"]
    rows = shares.where("p > q").select(columns)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = _skyband_rows(pa.concat_tables([held, table]) if held else table, top)
        yield from held.to_batches() if held else ()

    def merge(table: pa.Table) -> pa.Table:
        return _skyband_rows(table, top)

    found = rows.mapInArrow(local, rows.schema)
    found = (found.withColumn("merger", F.spark_partition_id() % MERGERS).groupBy("lang", "source", "merger")
             .applyInArrow(lambda t: merge(t.drop(["merger"])), rows.schema))
    found = found.groupBy("lang", "source").applyInArrow(merge, rows.schema)
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                         _apart(F.col("p"), F.col("q")).alias("value"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of each source from every other of its language, over all terms.

    The terms of a language are dealt into slices.  Each slice gets the list of the
    language's sources, which is as long as one group's share of the result.
    """
    slices = F.greatest(F.ceil(F.col("terms") / PAIR_TERMS), F.lit(1)).cast("long")
    used = shares.select("lang", F.pmod(F.xxhash64("term"), slices).alias("slice"), "term", "source", "p")
    parts = groups.select("lang", "source", "unused_share",
                          F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))

    def compare(key, used: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups["source"].to_pylist()
        size = len(names)
        # Every term of the slice is used by some source; the others have the share of no use.
        terms = used["term"].combine_chunks().dictionary_encode()
        sources = pc.index_in(used["source"], pa.array(names, pa.string()))
        shares = np.repeat(groups["unused_share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
        shares[sources.to_numpy(), terms.indices.to_numpy()] = used["p"].to_numpy()
        sums = np.zeros((size, size), np.int64)
        for own, row in zip(shares, sums):
            away = own - shares
            row[:] = (away * away // (own + shares)).sum(axis=1)
        one, other = np.nonzero(~np.eye(size, dtype=bool))
        names = pa.array(names, pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()),
                         "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                         "value": pa.array(sums[one, other])})

    sums = (used.groupBy("lang", "slice").cogroup(parts.groupBy("lang", "slice"))
            .applyInArrow(compare, "lang string, source string, item string, value long"))
    nearest_last = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                    F.row_number().over(nearest_last).alias("rank")))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP,
                  lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur together.

    Part ``pair`` has the distance from each other source of the language, part ``term``
    the ``top`` terms that the group uses more than its language does.  Ranks start at 1
    with the greatest value; equal values go by the item's UTF-8 bytes.  Terms count
    from ``min_documents`` documents of the language.

    A null language, source or text counts as an empty one.  Every row is a document of
    its own, repeated or not.  Groups without terms have shares too, so they are compared
    as well; in a language where no term is common enough, all distances are 0.  An empty
    table gives no rows.
    """
    documents = pick(documents, lang=lang_col, source=source_col, text=text_col).fillna("")
    # Rows of a term meet by language and term; the tasks that read the texts have counted them before.
    by_source = (term_counts(documents).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))
    terms = written(by_source.groupBy("lang", "term")
                    .agg(F.sum("uses").alias("everywhere"), F.sum("documents").alias("documents"),
                         F.collect_list(F.struct("source", "uses")).alias("by_source"))
                    .where(F.col("documents") >= min_documents), "audited-terms")
    return _compare(documents, terms, top)


def _compare(documents: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """Shares of the counted terms in each group and language, and what they say."""
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("total"))
    by_source = terms.select("lang", "term", "everywhere", F.inline("by_source"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("uses").alias("used"))
    groups = (documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(languages, "lang", "left").fillna(0)
              .withColumn("own_total", F.col("used") + 2 * F.col("terms"))
              .withColumn("lang_total", F.col("total") + 2 * F.col("terms")))
    unused = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("own_total"))).otherwise(1)
    # Written, so that Spark knows how small it is when it joins it to the terms.
    groups = written(groups.select("lang", "source", "terms", "own_total", "lang_total",
                                   unused.cast("long").alias("unused_share")), "audited-groups")
    shares = (by_source.join(groups, ["lang", "source"])
              .withColumn("p", _share(F.col("uses"), F.col("own_total")))
              .withColumn("q", _share(F.col("everywhere"), F.col("lang_total"))))
    return _between_sources(shares, groups).unionByName(_standing_out(shares, top))
