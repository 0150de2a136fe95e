"""The corpus pipeline as a whole: which documents reach the token store."""

import random
import zlib

import numpy as np

import corpus_pipeline
from cinelytics.llm import token_store

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti") for b in ("", "dan", "vor", "pel", "zim", "quo", "bren")]


def prose(seed: int, n: int) -> str:
    """Made-up words without meaning."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_only_clean_documents_are_stored(spark, tmp_path):
    # Made-up insults: "grobnak" and "vilemort" mark toxic documents.
    texts = {i: prose(i, 80) + (f" {('grobnak', 'vilemort')[i // 8 % 2]}" * 2 if i % 8 == 0 else "") for i in range(400)}
    items = {i: prose(5000 + i, 20) for i in range(5)}
    texts |= {400 + i: texts[2 * i + 1].title() for i in range(20)}
    texts |= {420 + i: f"{prose(600 + i, 40)} {items[i]} {prose(700 + i, 40)}" for i in range(5)}
    texts |= {430: None}
    tables = {
        "documents": ([(i, t, "xx", "one", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(i, 1, int(i % 8 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int"),
        "benchmark": (list(items.items()), "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    stored = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = [i for i in range(400) if i % 8] + [430]
    # A single source is taken once and whole; an empty text has no words to take.
    assert sorted(r.doc_id for r in stored if r.doc_id != 430) == clean[:-1]
    encode = token_store.PieceEncoder(corpus_pipeline.default_tokenizer())
    for r in stored[:20]:
        ids = np.append(encode([texts[r.doc_id] or ""])[0], np.uint32(2)).astype("<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
