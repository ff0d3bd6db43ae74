"""The operators of this package applied to the tables of a folder.

Every query takes ``(spark, folder)`` and works on its whole table. The
operators return texts, ids and spans; these queries reduce them to lengths
and digests, one row per document, piece or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    chat,
    close_vectors,
    line_chunks,
    packing,
    phrases,
    prefix_tree,
    quality_model,
    quality_rules,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
    vector_search,
)
from quarry.llm.labels import held_out
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir, materialize


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Simple-8b token files and list what they hold, read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens; one row per piece."""
    return pack_table(read_table(spark, folder, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    """Where the pieces of each document lie in sequences of 2,048 tokens."""
    pieces = packing.text_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return packing.pack_pieces(pieces).select(columns)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into sentence pieces, decode them again, and digest both results."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_pieces(docs, model).drop("text")
    decoded = sentence_pieces.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_table(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def group_table(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of documents: 4-word shingles, links of at most 4 bits.

    Has ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``component_print``.
    """
    prints = simhash.fingerprints(docs.select("doc_id", "text")).withColumn("text_hash", F.xxhash64("text")).drop("text")
    return simhash.near_groups(materialize(prints, "prints"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what their texts and loss spans hold, read back from the output."""
    turn_text = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chat.format_conversations(turns).withColumns({"_turns": turn_text, "_masked": chat.masked_text(F.col("formatted"), F.col("loss_spans"))})
    return read.select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
        F.length("_masked").cast("bigint").alias("loss_chars"),
        F.sha2("_masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    return line_chunks.remove_repeated_passages(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth vector with all others."""
    scaled = read_table(spark, folder, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.largest_products(scaled.filter("vec_id % 100 = 0"), scaled)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language, of those that occur 100 times or more."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def close_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and whether it stays for every vector; a cosine of 0.95 links two of them."""
    return close_vectors.link_close(read_table(spark, folder, "embeddings")).select("vec_id", "n_links", "component_id", "kept")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of shared conversation beginnings, each node with a digest of the conversations that end there."""
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    digested = nodes.join(prefix_tree.digests(ends), prefix_tree.NODE, "left")
    return digested.select(*nodes.columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def scored_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Scores of all documents with the decision that ``threshold`` makes."""
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by the additive model; 0.3 and more counts as good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    return scored_documents(quality_model.score(docs, model), F.col("score"), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by the recurrent network; 0.5 and more counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return scored_documents(toxicity.score(docs, model), F.col("score"), 0.5)
