"""The pipeline as a whole and the scores' columns, on a small corpus made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from meterline.llm import entrypoints
from meterline.llm.pieces import load_tokenizer


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the tables, the texts, and the ids of bad, toxic and copied documents."""
    rng, texts = random.Random(4), []
    for k in range(600):
        words = [rng.choice("bcdfg") + rng.choice("aeiou") + str(rng.randrange(1000)) for _ in range(60)]
        if k % 5 == 0:
            words[30] = f"grumbo{k % 7}x"
        texts.append(" ".join(w.upper() + "!!" if k % 4 == 1 else w for w in words))
    copies = {600 + k: 4 * k + 2 for k in range(0, 100, 7) if (4 * k + 2) % 5}
    rows = [(k, t, "en", "web" if k % 3 else "book", len(t)) for k, t in enumerate(texts)]
    rows += [(k, texts[of] + " end", "en", "web", 0) for k, of in copies.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 4 != 1), int(k % 5 == 0)) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] for r in rows}, copies


def test_pipeline_keeps_clean_documents_once_and_encodes_them_whole(spark, corpus):
    folder, texts, copies = corpus
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.run(spark, folder).collect()
    clean = {k for k in range(600) if k % 4 != 1 and k % 5}
    kept = {r.doc_id for r in found}
    assert not kept & copies.keys()
    assert len(kept - clean) <= 5 and len(clean - kept) <= 5
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.n_tokens and tokenizer.decode(ids, skip_special_tokens=False) == texts[r.doc_id]


@pytest.mark.parametrize("scores, folds, held, limit", [("quality_scores", 5, 0, 0.3), ("toxicity_scores", 3, 1, 0.7)])
def test_scores_tell_held_out_rows_and_decisions(spark, corpus, scores, folds, held, limit):
    folder, texts, _ = corpus
    found = getattr(entrypoints, scores)(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in found)
    assert all(r.predicted == int(r.score >= limit) for r in found) and {r.predicted for r in found} == {0, 1}


def test_token_limit_is_exceeded_above_512(spark, tmp_path):
    rows = [(n, "a" + " a" * (n - 1)) for n in (1, 511, 512, 513)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_tokens, r.over_limit) for r in entrypoints.token_counts(spark, str(tmp_path)).collect()}
    assert found == {n: (n, n > 512) for n, _ in rows}
