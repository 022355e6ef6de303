"""Each operator with production parameters over the tables of a data folder.

The tokenizer comes from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import quality, toxicity
from citypulse.llm.fingerprints import edited_fingerprints
from citypulse.llm.jaccard_join import near_duplicate_groups
from citypulse.llm.minhash_dedup import minhash_groups
from citypulse.llm.mixing import mix_sources
from citypulse.llm.packing import pack_documents
from citypulse.llm.phrases import collocations
from citypulse.llm.samples import labelled_sample
from citypulse.llm.scratch import ScratchTables
from citypulse.llm.sharding import shard_documents
from citypulse.llm.token_files import token_file_digests, write_token_files
from citypulse.llm.tokens import tokenizer_path
from citypulse.llm.vector_search import top_inner_products
from citypulse.sources.tables import read_table

# Texts of label 0 and 1 that a classifier is fitted on.
TOXICITY_SAMPLE = (3000, 1000)
QUALITY_SAMPLE = (800, 800)
SHARDS = 40
NEIGHBOURS = 20


def fold(folds: int) -> Column:
    """Fold of a document, from the crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_lexicon(documents: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned outside the held-out fold 2 of 4."""
    return toxicity.learn_lexicon(
        labelled_sample(documents, labels, "toxic", fold(4) != 2, TOXICITY_SAMPLE))


def quality_network(documents: DataFrame, labels: DataFrame) -> quality.ByteNetwork:
    """The network fitted outside the held-out fold 1 of 3."""
    return quality.fit_network(
        labelled_sample(documents, labels, "quality", fold(3) != 1, QUALITY_SAMPLE))


def _decided(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels were never used."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = toxicity_lexicon(documents, read_table(spark, data_dir, "labels"))
    return _decided(toxicity.score_toxicity(documents, lexicon), fold(4) == 2, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those whose labels were never used."""
    documents = read_table(spark, data_dir, "documents")
    network = quality_network(documents, read_table(spark, data_dir, "labels"))
    return _decided(quality.score_quality(documents, network), fold(3) == 1, 0.5)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files and return digests of the ids read back."""
    path = ScratchTables(spark, "token-files").path("ids")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_file_digests(spark, path)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector id with all other vectors."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS,
                              ScratchTables(spark, "vector-search"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), ScratchTables(spark, "packing"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), ScratchTables(spark, "near-duplicates"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"),
                               int(spark.conf.get("spark.sql.shuffle.partitions")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix where small sources gain weight."""
    return mix_sources(read_table(spark, data_dir, "documents"), ScratchTables(spark, "mixing"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 40, and among 41."""
    return shard_documents(read_table(spark, data_dir, "documents"), SHARDS)


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document by three-word shingles, and whether it is the one to keep."""
    return minhash_groups(read_table(spark, data_dir, "documents"), ScratchTables(spark, "minhash"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 tightest phrases of every language."""
    return collocations(read_table(spark, data_dir, "documents"), ScratchTables(spark, "phrases"))
