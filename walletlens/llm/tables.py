"""Names and schemas of the corpus input tables in a data directory."""

from walletlens.sources.tables import InputTable

# Corpus documents. n_chars is the text length in characters.
DOCUMENTS = InputTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)

# Binary (0/1) labels for a subset of the documents.
LABELS = InputTable("labels", "doc_id BIGINT, quality INT, toxic INT")

# Benchmark items that must be excluded from the training data.
BENCHMARK = InputTable("benchmark", "item_id BIGINT, text STRING")

EMBEDDINGS = InputTable("embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>")
