import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_documents, generate_text

# Synthetic data with nulls in every column, duplicate rows and duplicate ids.
_EDGE_CASE_ROWS = {
    "documents": [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_documents()
    ],
    "labels": [
        (None, 1, 1),
        (9000, None, None),
        (9001, 0, 1),
        (9003, 0, 0),
        (9003, 0, 0),
        (123_456, 1, 1),
    ],
    "benchmark": [
        (None, generate_text(50, 20)),
        (900, None),
        (901, ""),
        (902, "one"),
        (902, "one"),
    ],
    "pages": [
        (9000, None, None),
        (9001, "http://a.example/\r\nWARC-Type: injected", ""),
        (9003, "http://a.example/ü", "<p>\r\n\r\nWARC/1.1\r\n\U0001f600</p>"),
        (9002, "http://b.example/", "<p>\r\n\r\nWARC/1.1\r\n\U0001f600</p>"),
        (9002, "http://b.example/", "<p>\r\n\r\nWARC/1.1\r\n\U0001f600</p>"),
        (9002, "http://b.example/", generate_text(51, 200_000)),
        (None, "http://c.example/", ""),
        (None, "http://c.example/", "only here"),
    ],
}


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample corpus tables with edge-case rows appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
