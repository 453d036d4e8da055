"""Search jobs: chunk and embed filings, maintain the vector index and ledger, retrieve context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import chunk_id, year_to_epoch_ns
from marketlens.functions.embedding import Encoder, hashed_words
from marketlens.operators import companies as C
from marketlens.operators import filings as FL
from marketlens.operators import retrieval as R
from marketlens.operators import search_quality as Q
from marketlens.operators.chunking import chunk_texts
from marketlens.plans.common import staged_filings
from marketlens.sources import snapshots as SN
from marketlens.sources import tables as T
from marketlens.sources.ingest import cleaned_filings, newest_filings
from marketlens.sources.landed import read_landed

FILING_KEY = ["business", "date"]


def filing_chunks(texts: DataFrame) -> DataFrame:
    """Chunks of staged filing texts (no-break spaces made plain): business, date, chunk_index, chunk_text.

    Staged texts are already spread by company and year, so they are chunked where they are.
    """
    return chunk_texts(FL.with_plain_spaces(texts), FILING_KEY, "text")


def filing_records(newest: DataFrame, encoder: Encoder = hashed_words) -> DataFrame:
    """Vector records of newest filings as landed: cleaned, chunked and embedded."""
    return chunk_records(filing_chunks(cleaned_filings(newest)), encoder)


def chunk_records(chunks: DataFrame, encoder: Encoder = hashed_words) -> DataFrame:
    """Vector records: id, values, metadata{published_timestamp, chunk_index, chunk_text}, business, date."""
    return chunks.select(
        chunk_id("business", "date", "chunk_index").alias("id"),
        encoder("chunk_text", "document").alias("values"),
        F.struct(year_to_epoch_ns("date").alias("published_timestamp"), F.col("chunk_index"),
                 F.col("chunk_text")).alias("metadata"),
        "business", "date",
    )


def question_vectors(questions: DataFrame, encoder: Encoder = hashed_words) -> DataFrame:
    return questions.select("query_id", encoder("text", "query").alias("values"))


def chunk_text(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of every staged filing text."""
    return filing_chunks(staged_filings(spark, root))


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """One document-mode vector per chunk."""
    chunks = filing_chunks(staged_filings(spark, root))
    return chunks.select("business", "date", "chunk_index", hashed_words("chunk_text", "document").alias("values"))


def embed_questions(spark: SparkSession, root: str, encoder: Encoder = hashed_words) -> DataFrame:
    """One query-mode vector per question."""
    return question_vectors(read_landed(spark, root, "questions"), encoder)


def chunk_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Vector records for every chunk of every staged filing."""
    return chunk_records(filing_chunks(staged_filings(spark, root)))


def flat_records(records: DataFrame) -> DataFrame:
    return records.select("id", "business", "date", F.col("metadata.chunk_index").alias("chunk_index"),
                          F.col("metadata.chunk_text").alias("chunk_text"))


def upsert_chunks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Insert or replace vector records by id in a copy of the chunk store; returns the new snapshot."""
    wh = warehouse or T.fresh_warehouse(spark, "upsert")
    store = T.table_dir(wh, "chunk_store")
    SN.write_snapshot(spark, store, read_landed(spark, root, "chunk_store"))
    # Chunks are read twice, for their ids and for the new records, so they are cut once before.
    batch = f"{wh.rstrip('/')}/batch-{SN.new_version_name()}"
    filing_chunks(staged_filings(spark, root)).write.parquet(batch)
    SN.upsert(spark, store, chunk_records(spark.read.parquet(batch)), "id")
    return flat_records(SN.read_current(spark, store))


def mark_indexed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the vectors of pending filings, then add the written keys to a copy of the ledger; returns the ledger."""
    wh = warehouse or T.fresh_warehouse(spark, "mark-indexed")
    index_filings(spark, root, wh)
    return spark.read.parquet(T.table_dir(wh, "filing_ledger"))


def index_filings(spark: SparkSession, root: str, warehouse: str | None = None,
                  encoder: Encoder = hashed_words) -> DataFrame:
    """Index filings not yet in the ledger: chunk, embed, upsert vectors, then record the keys.

    Keys in the ledger are left out before any text is cleaned. Vectors are written (as a new index snapshot)
    before the ledger rows, so a crash in between repeats work on the next run instead of losing filings.
    Returns the records written; a rerun writes nothing.
    """
    wh = warehouse or T.fresh_warehouse(spark, "index")
    store = T.table_dir(wh, "chunk_store")
    ledger_path = T.table_dir(wh, "filing_ledger")
    if not SN.exists(spark, store):
        SN.write_snapshot(spark, store, read_landed(spark, root, "chunk_store"))
    if not T._exists(spark, ledger_path):
        read_landed(spark, root, "filing_ledger").select(*FILING_KEY).write.parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    pending = newest_filings(read_landed(spark, root, "filing_sections")).join(ledger, FILING_KEY, "left_anti")
    batch_path = f"{wh.rstrip('/')}/batch-{SN.new_version_name()}"
    n = T.write_counted(filing_records(pending, encoder), batch_path)
    records = T.read_table(spark, batch_path, T.TARGET_SCHEMAS["chunks"])
    if n > 0:
        SN.upsert(spark, store, records, "id")
        T.append_new(spark, records.select(*FILING_KEY).distinct(), ledger_path, FILING_KEY)
    return records.select("id", "business", "date", F.col("metadata.chunk_index").alias("chunk_index"),
                          F.col("metadata.chunk_text").alias("chunk_text"),
                          F.col("metadata.published_timestamp").alias("published_timestamp"), "values")


def reembed_index(spark: SparkSession, root: str, encoder: Encoder = hashed_words,
                  warehouse: str | None = None) -> DataFrame:
    """Encode every stored chunk again with ``encoder`` and replace the index by the new vectors.

    The new version becomes current only once all its vectors are written and found to have one length; otherwise
    the job fails and the old index stays.
    """
    store = T.table_dir(warehouse or T.fresh_warehouse(spark, "reembed"), "chunk_store")
    if not SN.exists(spark, store):
        SN.write_snapshot(spark, store, read_landed(spark, root, "chunk_store"))
    old = SN.read_current(spark, store)
    new = old.withColumn("values", encoder("metadata.chunk_text", "document").cast("array<float>"))
    SN.write_snapshot(spark, store, new.select(*old.columns), check=_one_vector_length)
    return SN.read_current(spark, store).select(
        "id", "business", "date", "metadata.chunk_index", "metadata.chunk_text", "values")


def refresh_index(spark: SparkSession, root: str, encoder: Encoder = hashed_words, warehouse: str | None = None) -> DataFrame:
    """Bring the stored chunks of indexed reports in line with the reports' current texts.

    Returns how many chunks of each report were kept, changed, added and removed. Only changed and added chunks are
    embedded, and all changes become current together. Where nothing changed, nothing is written.
    """
    wh = warehouse or T.fresh_warehouse(spark, "refresh")
    store, batch = T.table_dir(wh, "chunk_store"), f"{wh.rstrip('/')}/refresh-{SN.new_version_name()}"
    if not SN.exists(spark, store):
        SN.write_snapshot(spark, store, read_landed(spark, root, "chunk_store"))
    old = SN.read_current(spark, store)
    staged_filings(spark, root).join(old, FILING_KEY, "left_semi").write.parquet(f"{batch}/texts")
    texts = spark.read.parquet(f"{batch}/texts")
    new = filing_chunks(texts).withColumn("id", chunk_id("business", "date", "chunk_index")).withColumn("is_new", F.lit(True))
    stored = old.join(texts, FILING_KEY, "left_semi").select(
        "id", *FILING_KEY, F.col("metadata.chunk_text").alias("old_text"), F.lit(True).alias("is_old"))
    state = F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "removed") \
        .when(F.col("old_text").eqNullSafe(F.col("chunk_text")), "kept").otherwise("changed")
    new.join(stored, ["id", *FILING_KEY], "full_outer").select(
        "id", *FILING_KEY, "chunk_index", "chunk_text", state.alias("state")).write.parquet(f"{batch}/chunks")
    chunks = spark.read.parquet(f"{batch}/chunks")
    stale = chunks.where("state != 'kept'")
    if not stale.isEmpty():
        records = chunk_records(stale.where("state != 'removed'"), encoder)
        SN.write_snapshot(spark, store, old.join(stale, "id", "left_anti").unionByName(records))
    return chunks.groupBy(*FILING_KEY).agg(
        *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("kept", "changed", "added", "removed")])


def _one_vector_length(records: DataFrame) -> None:
    found = records.agg(F.min(F.size("values")), F.max(F.size("values")), F.count_if(F.col("values").isNull())).first()
    if found[0] != found[1] or found[2]:
        raise ValueError(f"the encoder gave vectors of {found[0]} to {found[1]} numbers and {found[2]} nulls")


def _stored_chunks(spark: SparkSession, root: str, warehouse: str | None) -> DataFrame:
    """The index that an earlier job keeps under ``warehouse``, or the landed one."""
    return SN.read_current(spark, T.table_dir(warehouse, "chunk_store")) if warehouse else read_landed(spark, root, "chunk_store")


def _hits(spark: SparkSession, root: str, k: int, encoder: Encoder = hashed_words, warehouse: str | None = None) -> DataFrame:
    chunks = _stored_chunks(spark, root, warehouse)
    return R.with_chunk_fields(R.top_k_similar(embed_questions(spark, root, encoder), chunks, k), chunks)


def top_k_similar(spark: SparkSession, root: str, k: int = 5, encoder: Encoder = hashed_words,
                  warehouse: str | None = None) -> DataFrame:
    """The k stored chunks most similar to each question, with their metadata.

    ``encoder`` must be the one that the index was made with; ``warehouse`` holds an index written by
    ``index_filings`` or ``reembed_index``.
    """
    return _hits(spark, root, k, encoder, warehouse)


def company_search(spark: SparkSession, root: str, k: int = 5, encoder: Encoder = hashed_words,
                   warehouse: str | None = None) -> DataFrame:
    """The k stored chunks most similar to each question, from reports of the companies and years that it names only.

    A question that names no company is searched in all companies' reports, and likewise for years.
    """
    chunks, questions = _stored_chunks(spark, root, warehouse), read_landed(spark, root, "questions")
    names = C.company_names(chunks.select("business"), read_landed(spark, root, "source_documents"))
    asked = question_vectors(questions, encoder).join(
        questions.select("query_id", F.explode_outer(C.named_years("text")).alias("date")), "query_id").join(
        C.named_companies(questions, names), "query_id", "left")
    anything = F.col("business").isNull() & F.col("date").isNull()
    # A chunk is in the lists of its company, of its year and of both; a question in those of what it names.
    none = F.lit(None).cast("string")
    lists = [F.to_json(F.struct(b.alias("business"), d.alias("date"))) for b, d in (
        (F.col("business"), F.col("date")), (F.col("business"), none), (none, F.col("date")))]
    narrow = R.top_k_in_lists(asked.where(~anything).withColumn("_list", lists[0]),
                              chunks.withColumn("_list", F.explode(F.array_distinct(F.array(*lists)))), k)
    hits = narrow.unionByName(R.top_k_similar(asked.where(anything), chunks, k))
    return R.with_chunk_fields(hits, chunks)


def approx_top_k_similar(spark: SparkSession, root: str, k: int = 5, encoder: Encoder = hashed_words,
                         warehouse: str | None = None) -> DataFrame:
    """Approximate nearest chunks per question (inverted-file search)."""
    hits = R.approx_top_k_similar(embed_questions(spark, root, encoder), _stored_chunks(spark, root, warehouse), k)
    return hits.select("query_id", "rank", "id", "score")


def build_context(spark: SparkSession, root: str) -> DataFrame:
    """Each question's five nearest chunk texts joined in rank order."""
    return R.build_context(_hits(spark, root, 5))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Answer-ready prompt per question with retrieved context."""
    contexts = R.build_context(_hits(spark, root, 5))
    return R.build_prompts(contexts, read_landed(spark, root, "questions")).select("query_id", "prompt")


def retrieve_context(spark: SparkSession, root: str, k: int = 5, encoder: Encoder = hashed_words,
                     warehouse: str | None = None) -> DataFrame:
    """Embed each question, find its nearest chunks, and build context and prompt."""
    contexts = R.build_context(_hits(spark, root, k, encoder, warehouse))
    return R.build_prompts(contexts, read_landed(spark, root, "questions"))


def evaluate_search(spark: SparkSession, root: str, encoder: Encoder = hashed_words, warehouse: str | None = None) -> DataFrame:
    """How well ``encoder`` finds the reports that document tags point to, with the tags as questions.

    Stored vectors have no influence: every chunk is encoded again. The mean over all terms is written to the table
    ``search_quality`` under ``warehouse``.
    """
    wh = warehouse or T.fresh_warehouse(spark, "evaluate")
    run = f"{wh.rstrip('/')}/evaluation-{SN.new_version_name()}"
    chunks = read_landed(spark, root, "chunk_store")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    answers = written(Q.tagged_filings(read_landed(spark, root, "document_tags"), read_landed(spark, root, "source_documents"),
                                       chunks), "answers")
    terms = written(answers.select("term").distinct().select("term", encoder("term", "query").alias("values")), "terms")
    vectors = written(chunks.select(*FILING_KEY, encoder("metadata.chunk_text", "document").alias("values")), "vectors")
    found = written(Q.average_precision(Q.ranked_answers(answers, terms, vectors)), "terms_found")
    found.agg(F.count(F.lit(1)).alias("n_terms"), F.avg("average_precision").alias("mean_average_precision")) \
        .write.mode("append").parquet(T.table_dir(wh, "search_quality"))
    return found
