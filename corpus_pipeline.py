"""Clean a folder's documents for training: four stages, each over all that the one before it kept.

Every stage's result is written as Parquet and read again by the next, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatebook.llm import fingerprints, language, packing, quality_rules
from estatebook.llm.queries import tokenizer_file
from estatebook.llm.tables import pass_few_rows, sent_if_small, settled, shared_folder


#: Letters a phrase has at least, on average, in a text of a language that was learned.  Languages
#: left out of the training reach 2 to 3.3, the others 5 to 6 and at least 3.8.
SHORTEST_PHRASE = 3.5
#: Texts with fewer letters say too little about that.
FEWEST_LETTERS = 250


def own_names(docs: DataFrame, *read: str) -> list[str]:
    """Names for the columns of documents that no operator uses, but for those that it is to read."""
    return [c if c in read else f"column_{i}" for i, c in enumerate(docs.columns)]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and fill in missing labels.

    Null texts and texts without a letter have no language and go, and so do
    longer texts that no learned language explains.  Without any labelled
    document there is nothing to judge by, and all stay.
    """
    pass_few_rows(spark)
    parser = language.fit(language.training_texts(docs, F.lit(True)))
    if not parser.languages:
        return docs
    names = own_names(docs, "text", "lang")
    explained = (F.col("phrase_length") >= SHORTEST_PHRASE) | (F.col("n_symbols") < FEWEST_LETTERS)
    found = language.identify(docs.toDF(*names), parser).where((F.col("lang_pred") != language.UNKNOWN) & explained)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*names).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are long enough, don't repeat themselves and come from an acceptable source.

    Null and empty texts are too short and go.
    """
    names = own_names(docs, "text", "source")
    return quality_rules.judged(docs.toDF(*names)).where("kept").select(*names).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and one row of it.

    Different texts may share an id: rows of such ids are told apart by their
    fingerprints.  A document without an id stays.
    """
    pass_few_rows(spark)
    groups = settled(fingerprints.copy_groups(docs, shingle_words=3, max_bits=2))
    later = groups.where("doc_id != component_id").select("doc_id")
    shared = settled(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if shared.isEmpty():
        return docs.join(sent_if_small(later), "doc_id", "left_anti").select(*docs.columns)
    single = docs.join(sent_if_small(later.union(shared)), "doc_id", "left_anti")
    first = groups.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    several = docs.join(shared, "doc_id", "left_semi").withColumn("copy_print", fingerprints.fingerprint_of(F.col("text"), 3))
    kept = several.join(first.select("doc_id", F.col("fingerprint").alias("copy_print")), ["doc_id", "copy_print"], "left_semi")
    return single.select(*docs.columns).union(kept.dropDuplicates(["doc_id", "copy_print"]).select(*docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of at most 1024: one row per piece, with its ids.

    A null or empty text is one piece with only the end.
    """
    pass_few_rows(spark)
    return packing.packed(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", without_near_copies),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed sequences."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
