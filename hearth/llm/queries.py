"""One function per corpus job, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as ``<name>.parquet``.  Every job covers its whole table with
the operators' default parameters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import benchmark_leaks as leaks
from hearth.llm import conversation_trie as tries
from hearth.llm import language_id
from hearth.llm import licence_scan as licences
from hearth.llm import merkle_manifest as merkle
from hearth.llm import near_duplicates as duplicates
from hearth.llm import nearest_vectors as neighbours
from hearth.llm import ngram_model
from hearth.llm import quality
from hearth.llm import repeated_passages as passages
from hearth.llm import source_mix as mix
from hearth.llm import toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.LanguageModel.learn(
        documents.where(~_held_out()), id_column="doc_id", text_column="text", lang_column="lang")
    found = language_id.language_ids(documents, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether to select it."""
    documents, ratings = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.OrdinalModel.learn(
        documents, ratings.where(~_held_out()), id_column="doc_id", text_column="text", grade_column="quality")
    return quality.grades(documents, model).withColumn("held_out", _held_out())


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by its nearest labelled examples."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    index = toxicity.ExampleIndex.learn(
        documents, labels.where(~_held_out()), id_column="doc_id", text_column="text", label_column="toxic")
    scored = toxicity.toxicity(documents, index)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted", "evidence")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps once passages that earlier documents hold are cut."""
    parsed = passages.repeated_passages(_table(spark, data_dir, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or slightly edited."""
    return leaks.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document when sources weigh 5, 2 and 1 in turn."""
    documents = _table(spark, data_dir, "documents")
    mixed = mix.mix_sources(documents, mix.cyclic_weights(documents, (5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return licences.licence_scan(_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, roots and proof of every document, each checked against the dataset's root.

    The text of one document in five, by a checksum of its id, is put in lower case
    before the check, which fails wherever that changed anything.
    """
    documents = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle.leaf_digest(*fields[:-1], small))
    manifest = merkle.merkle_manifest(documents.withColumn("altered", altered), fields, carry=["altered"])
    folded = merkle.folded_root(F.coalesce("carried.altered", "leaf"), F.col("proof"))
    return manifest.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                           folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of conversations that begin like the first of their hundred.

    Each conversation takes up to five turns, by a checksum of its id, from the one whose
    id is the next lower multiple of 100, and goes on with its own later turns.
    """
    trie = tries.conversation_trie(_table(spark, data_dir, "conversations"), base=F.expr("conv - conv % 100"),
                                   head=F.crc32(F.col("conv").cast("string")) % 6)
    found = trie.nodes.join(tries.ending_digests(trie), ["depth", "print"], "left")
    return found.select(F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six in seven of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = ngram_model.text_scores(_table(spark, data_dir, "documents"), fold != 2)
    return scored.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
