"""Pack documents into training sequences, each filled with a seed document's lexical neighbours.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context
Utilization" (2023). Each document is linked to its top BM25 neighbours across the corpus, and the
resulting groups are distributed over shards of bounded size. Within a shard, each context window
starts with a seed and is filled with the unused documents that BM25 ranks highest for it. The last
document is split at the window boundary, and its remainder seeds the next window. Only a shard's
last window is padded.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from rentmill.llm.cluster import ship_library
from rentmill.llm.packing.bm25 import (
    CorpusStatistics,
    Postings,
    ShardIndex,
    compute_corpus_statistics,
    map_shards,
)
from rentmill.llm.packing.links import (
    NUM_NEIGHBOURS,
    find_top_neighbours,
    merge_linked_groups,
)
from rentmill.llm.packing.tokens import ID_TYPE, encode_texts
from rentmill.llm.running_totals import with_running_totals
from rentmill.operators.joins import attach
from rentmill.sources.filesystem import Folder
from rentmill.workspace import (
    snapshot_with_metrics,
    prompt_shuffle_cleanup,
    materialize_result,
    snapshot,
)

# Size of a block in the corpus-wide neighbour search, measured in shards.
SHARDS_PER_BLOCK = 2
# A linked group is split into parts that each fill at most this fraction of a shard.
MAX_ANCHOR_SHARE = 0.25
# Rows with the same id stay in the same part, unless the id has more rows than this.
MAX_ROWS_TOGETHER = 16
# Low bits of a sequence or row id that hold its index within the shard.
NUMBER_BITS = 32

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, row_id bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    separator_id: int = 0,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise each ``text``, append ``separator_id`` and split the ids into pieces of sequences.

    A piece holds ``length`` of its document's ``doc_tokens`` ids, beginning at ``start``. It is
    placed at ``offset`` in sequence ``sequence_id``, and ``ids`` stores its tokens as little-endian
    unsigned 32-bit integers. A sequence has no gaps and at most ``window`` ids.

    A null text is treated as empty and yields only the separator. A long text spans several
    sequences. Every row is packed, even with a null or duplicate ``doc_id``; ``row_id``
    distinguishes such rows. Ties go to the smaller id, and duplicates of the seed's text rank last.
    Other columns are ignored, and an empty input produces no pieces.

    ``tokenizer_file`` is a local path or a URI. Its contents are the only forced broadcast.
    A larger ``shard_bytes`` gives closer neighbours at the cost of memory and time.
    The neighbour search scores all pairs of distinct texts, so it takes quadratic time.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    with prompt_shuffle_cleanup(spark):
        corpus_stats = compute_corpus_statistics(texts)
        sharded = _with_shard(
            _with_anchor(texts, corpus_stats, shard_bytes), shard_bytes
        )
    tokenizer_json = spark.sparkContext.broadcast(_read_file(spark, tokenizer_file))
    separator = np.array(separator_id, ID_TYPE).tobytes()

    def pack_shard(shard: pa.Table, postings: Postings) -> pa.Table:
        ids = [
            encoded + separator
            for encoded in encode_texts(tokenizer_json.value, shard["text"].to_pylist())
        ]
        token_counts = np.array([len(encoded) // ID_TYPE.itemsize for encoded in ids])
        text_codes = shard["text"].chunk(0).dictionary_encode().indices.to_numpy()
        pieces = list(
            _fill_windows(
                ShardIndex(postings, len(shard)), token_counts, text_codes, window
            )
        )

        rows, starts, lengths = np.array(pieces).T
        sequences, offsets = np.divmod(np.cumsum(lengths) - lengths, window)
        base_id = shard["shard"][0].as_py() << NUMBER_BITS
        itemsize = ID_TYPE.itemsize
        piece_tokens = [
            ids[row][start * itemsize : (start + length) * itemsize]
            for row, start, length in pieces
        ]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[rows],
                "sequence_id": base_id + sequences,
                "offset": offsets,
                "row_id": base_id + rows,
                "ids": pa.array(piece_tokens, pa.binary()),
            }
        )

    return map_shards(
        sharded, corpus_stats, ["doc_id", "text"], pack_shard, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return ``ids`` padded to ``window`` and ordered ``piece_lengths`` for each ``sequence_id``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(padding_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
        sorted_pieces["length"].alias("piece_lengths"),
    )


def _read_file(spark: SparkSession, path: str) -> str:
    folder, _, name = (
        path if "://" in path else f"file://{Path(path).resolve()}"
    ).rpartition("/")
    return Folder(spark, folder).read_text(name)


def _with_anchor(
    texts: DataFrame, corpus_stats: CorpusStatistics, shard_bytes: int
) -> DataFrame:
    """Assign the same group id, ``anchor``, to documents that are linked as top neighbours."""
    num_shards = (
        corpus_stats.text_bytes + corpus_stats.documents * NUM_NEIGHBOURS
    ) / shard_bytes
    hashed = texts.withColumn("wording", xxhash64("text"))
    if num_shards <= 1:
        # All documents fit in a single shard, so their links do not matter.
        return hashed.withColumnRenamed("wording", "anchor")

    def build_groups() -> DataFrame:
        size = octet_length("text").cast("bigint") + NUM_NEIGHBOURS
        sizes = hashed.groupBy("wording").agg(
            F.sum(size).alias("bytes"), F.max(size).alias("once")
        )
        sizes, distinct_metrics = snapshot_with_metrics(sizes, bytes=F.sum("once"))
        num_blocks = math.ceil(
            distinct_metrics["bytes"] / shard_bytes / SHARDS_PER_BLOCK
        )
        links = snapshot(find_top_neighbours(texts, corpus_stats, num_blocks))
        return merge_linked_groups(
            links, sizes.drop("once"), MAX_ANCHOR_SHARE * shard_bytes
        )

    grouped = hashed.join(
        materialize_result(texts.sparkSession, build_groups), "wording", "left"
    )
    return grouped.select(
        "doc_id", "text", coalesce("anchor", "wording").alias("anchor")
    )


def _with_shard(grouped_docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each ``anchor`` group to one ``shard``, splitting oversized groups across several."""
    helper_columns = {
        "bytes": octet_length("text").cast("bigint") + NUM_NEIGHBOURS,
        "serial": monotonically_increasing_id(),
    }
    docs, metrics = snapshot_with_metrics(
        grouped_docs.withColumns(helper_columns), bytes=F.sum("bytes")
    )
    num_shards = math.ceil((metrics["bytes"] or 1) / shard_bytes)
    num_parts = ceil(F.sum("bytes") / (MAX_ANCHOR_SHARE * shard_bytes)).alias("parts")
    anchors = snapshot(
        docs.groupBy("anchor").agg(F.sum("bytes").alias("size"), num_parts)
    )
    # Assign groups round-robin, largest first, to balance the shards.
    anchors = with_running_totals(
        anchors, [desc("size"), "anchor"], {"turn": col("parts")}
    )
    skewed_ids = docs.groupBy("doc_id").count().where(col("count") > MAX_ROWS_TOGETHER)

    salted_hash = xxhash64("doc_id", when(isnotnull("count"), col("serial")))
    shard = pmod(col("turn") - 1 - pmod(salted_hash, "parts"), lit(num_shards)).alias(
        "shard"
    )
    docs = attach(attach(docs, skewed_ids, ["doc_id"], "left"), anchors, ["anchor"])
    return docs.select("doc_id", "text", shard)


def _fill_windows(
    index: ShardIndex, token_counts: np.ndarray, text_codes: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each piece's document, start and length, in packing order."""
    used = np.zeros(len(token_counts), bool)
    seed, scores, remaining = 0, None, 0
    for _ in range(len(token_counts)):
        if remaining and scores is None:
            scores = index.scores(seed)
            scores[text_codes == text_codes[seed]] = -1
            scores[used] = -np.inf
        doc = int(scores.argmax() if remaining else used.argmin())
        used[doc] = True
        if remaining:
            scores[doc] = -np.inf
        start, doc_tokens = 0, int(token_counts[doc])
        while start < doc_tokens:
            if not remaining:
                seed, scores, remaining = doc, None, window
            length = min(remaining, doc_tokens - start)
            yield doc, start, length
            start = start + length
            remaining = remaining - length
