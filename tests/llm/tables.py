"""Small corpus tables for tests."""

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string, label string",
    "labels": "doc_id long, quality int, toxic int, text string",
    "pages": "page_id long, url string, html string, digest string, key string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int, list string, rank string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def write(spark, folder, **tables):
    """Write each table's rows, padded with nulls, and return the folder. Some columns are extra on purpose."""
    for name, rows in tables.items():
        width = SCHEMAS[name].replace("array<float>", "array").count(",") + 1
        padded = [(*row, *[None] * (width - len(row))) for row in rows]
        spark.createDataFrame(padded, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
