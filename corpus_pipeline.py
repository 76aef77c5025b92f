"""Turn a table of documents into a training mix.

Each stage takes all documents that the one before it kept.  ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.benchmark_leaks import benchmark_leaks
from hearth.llm.language_id import UNKNOWN, LanguageModel, language_ids
from hearth.llm.near_duplicates import near_duplicates
from hearth.llm.repeated_passages import repeated_passages
from hearth.llm.source_mix import cyclic_weights, mix_sources
from hearth.session import new_run_id, shared_root

# A document goes if no language has at least this share of belief and there is evidence against each.
LEAST_BELIEF = 0.5
WEIGHTS = (5, 2, 1)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as one column ``row``, beside their text, source and a ``key`` that only equal documents share."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.xxhash64("doc_id", "text").alias("key"), "text", "source")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in missing ``lang`` values.

    Texts without a letter, null and empty ones included, have no language.  Texts too
    short to tell stay, and a missing ``lang`` of theirs stays missing.  If no
    document has a ``lang`` to learn from, only those go.
    """
    model = LanguageModel.learn(docs, id_column="doc_id", text_column="text", lang_column="lang")
    found = language_ids(_keyed(docs), model, id_column="row")
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_BELIEF)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (clear | ~F.col("unlike"))) if model.languages else found.where(
        F.col("row.text").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", F.when(clear, F.col("lang_pred")))
    return kept.select(*[(lang if c == "lang" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Rows that share an id stay or go together; rows without one stay.
    """
    classes = near_duplicates(docs)
    others = classes.where("class_id <> doc_id").select("doc_id").join(
        classes.where("class_id = doc_id").select("doc_id"), "doc_id", "left_anti")
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds; a document with no word left goes."""
    parsed = repeated_passages(docs, keep_spacing=True, carry=[c for c in docs.columns if c != "text"])
    kept = parsed.where("kept_text <> ''")
    own = {"text": F.col("kept_text").alias("text"), "n_chars": F.length("kept_text").cast("long").alias("n_chars")}
    return kept.select(*[own.get(c, F.col("carried").getField(c).alias(c)) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, exactly or slightly edited."""
    keyed = _keyed(docs)
    leaks = benchmark_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="key")
    return keyed.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents until the sources have their shares of the mix.

    Adds ``taken``, the words the mix takes of a document (twice its size if it is
    repeated), and ``finish``, its turn in the mix.  Documents not taken go.
    """
    keyed = _keyed(docs)
    mix = mix_sources(keyed, cyclic_weights(docs, WEIGHTS), id_column="key").where("taken > 0")
    mix = mix.groupBy("key").agg(F.max("taken").alias("taken"), F.min("finish").alias("finish"))
    old = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("taken", "finish")]
    return keyed.join(mix, "key").select(*old, "taken", "finish")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; every stage's result stays in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus/{new_run_id()}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
