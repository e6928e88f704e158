"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ka lo mi ren tus va zo pel dri on ash qui bor é ü".split()
STOP_WORDS = "the of and to in a is that".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12345 !!! ...",
    "no break and wide spaces\x1cand\x85controls\x00too",
    "İstanbul ÉCOLE Straße ΣΟΦΟΣ 日本語のテキスト 👩‍⚕️ 𝔘𝔫𝔦",
    "x" * 3000,
    "again " * 200,
]


class TextGenerator(random.Random):
    """Seeded generator of sentences with a few frequent stop words and many rare words."""

    def words(self, count, syllables=SYLLABLES):
        return [
            (
                self.choice(STOP_WORDS)
                if self.random() < 0.4
                else "".join(self.choices(syllables, k=self.randint(2, 4)))
            )
            for _ in range(count)
        ]

    def line(self, count, syllables=SYLLABLES):
        return " ".join(self.words(count, syllables)).capitalize() + "."

    def text(self, num_lines, words_per_line=25):
        return "\n".join(self.line(words_per_line) for _ in range(num_lines))


def create_documents_df(spark, texts, partitions=3):
    """Create a repartitioned DataFrame of texts with sequential `doc_id` values starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(partitions)


def write_corpus(folder, texts, langs=None, benchmark=()):
    """Write the `documents` (two files, IDs from 0) and `benchmark` Parquet tables and return their directory."""
    rows = [
        dict(
            doc_id=doc_id,
            text=text,
            lang=langs and langs[doc_id],
            n_chars=None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    (documents_dir := Path(folder, "documents.parquet")).mkdir(parents=True)
    for part in range(2):
        pq.write_table(
            pa.Table.from_pylist(rows[part::2], DOCUMENTS_SCHEMA),
            documents_dir / f"part-{part}.parquet",
        )
    benchmark_columns = {
        "item_id": pa.array(range(len(benchmark)), pa.int64()),
        "text": pa.array(benchmark, pa.string()),
    }
    pq.write_table(pa.table(benchmark_columns), Path(folder, "benchmark.parquet"))
    return str(folder)


def stored(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
