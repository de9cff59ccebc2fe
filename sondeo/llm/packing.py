"""Best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sondeo.llm.tokens import encoder
from sondeo.sources.tables import materialize, new_output_dir, read_table


def token_pieces(text: Column, tokenizer_path: str, size: int = 2048, end_id: int = 0) -> Column:
    """Array of a text's pieces ``(piece, start, length, ids)`` of at most ``size`` tokens.

    ``end_id`` closes the text, so a null or empty one is that single token.
    ``ids`` holds little-endian unsigned 32-bit token ids; ``start`` counts the
    text's tokens before the piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = encoder(tokenizer_path).encode
        offsets, starts, ids = [0], [], []
        for text in texts:
            whole = encode(text.as_py()) + end
            starts += range(0, len(whole) // 4, size)
            ids += [whole[k:k + 4 * size] for k in range(0, len(whole), 4 * size)]
            offsets.append(len(ids))
        begin = np.array(starts, np.int64)
        fields = [pa.array(begin // size, pa.int32()), pa.array(begin),
                  pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]))

    return cut(text)


def plan(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Sequences filled alike are one entry with a count, so the work depends on
    the number of different lengths, not of pieces.  Returns runs ``(length,
    first_rank, end_rank, first_sequence, offset)``: the piece with rank r of
    its length lies in sequence ``first_sequence + r - first_rank``.
    """
    open_ = defaultdict(list)  # room left -> [(first sequence, sequences)]
    rooms: list[int] = []
    runs, sequences = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if (at := bisect_left(rooms, length)) < len(rooms):
                room = rooms[at]
                first, count = open_[room].pop()
                if not open_[room]:
                    del rooms[at]
                used = min(left, count)
                if count > used:
                    leave(room, first + used, count - used)
            else:
                room, first = size, sequences
                per = size // length
                used = -(-left // per)  # as many as this length fills by itself
                sequences += used
            runs.append((length, rank, rank + used, first, size - room))
            leave(room - length, first, used)
            rank, left = rank + used, left - used
    return runs


def pack(pieces: DataFrame, order: list[str], size: int = 2048) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``size`` tokens.

    ``pieces`` needs ``length`` (1 to ``size``); ``order`` names the columns
    that identify a row.  Only the histogram of lengths, at most ``size`` rows,
    is planned on the driver.  Pieces are ranked within their length over many
    shards, so a length shared by most pieces is ranked in parallel.  Rows that
    are equal in all of ``order`` get places of their own.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``, in
    place of any that it had.
    """
    spark = pieces.sparkSession
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*order), F.lit(shards)))
    counts = materialize(dealt.groupBy("length", "_shard").agg(F.count("*").alias("_n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(plan(histogram, size),
                                 "length long, _from long, _to long, _sequence long, _offset long")
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    rank = F.row_number().over(Window.partitionBy("length", "_shard").orderBy(*order)) - 1
    ranked = dealt.withColumn("_rank", rank).join(bases, ["length", "_shard"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return (ranked.join(F.broadcast(runs), "length")  # a few runs for each length
            .where("_rank >= _from AND _rank < _to")
            .select(*kept, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset")))


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048) -> DataFrame:
    """Every piece of each document with its tokens and its place in a training sequence.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``; ``ids``
    is that of :func:`token_pieces`.  A sequence is the ids of its pieces by offset.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_output_dir(docs.sparkSession, "packing")  # zstd halves token ids, a checkpoint stores them whole
    docs.select("doc_id", F.inline(token_pieces(F.col("text"), path, size))).write.option("compression", "zstd").parquet(folder)
    return pack(docs.sparkSession.read.parquet(folder), ["doc_id", "piece", "start", "ids"], size)


def pack_digest(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048) -> DataFrame:
    """:func:`pack_texts` with a checksum in place of the ids."""
    return pack_texts(docs, tokenizer_path, size).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_digest(read_table(spark, tables_dir, "documents"))
