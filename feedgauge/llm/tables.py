"""Input table definitions and schemas for a corpus."""

from pyspark.sql.types import ArrayType, FloatType

from feedgauge.sources.tables import InputTable, build_schema

DOCUMENTS = InputTable(
    "documents",
    build_schema(
        doc_id="long", text="string", lang="string", source="string", n_chars="long"
    ),
)
LABELS = InputTable(
    "labels", build_schema(doc_id="long", quality="integer", toxic="integer")
)
BENCHMARK = InputTable("benchmark", build_schema(item_id="long", text="string"))
EMBEDDINGS = InputTable(
    "embeddings",
    build_schema(vec_id="long", label="integer").add(
        "embedding", ArrayType(FloatType())
    ),
)
PAGES = InputTable("pages", build_schema(page_id="long", url="string", html="string"))
CONVERSATIONS = InputTable(
    "conversations",
    build_schema(conv_id="long", turn="long", role="string", text="string"),
)
