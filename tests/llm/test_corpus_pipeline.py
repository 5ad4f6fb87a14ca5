from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hazeline.llm.frames import materialize_table
from hazeline.llm.queries import SCHEMAS
from tests.llm.support import extra_columns_intact, random_text, with_extra_columns
from tests.support import make_arrow_table, make_df, rows


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 200) for doc_id in range(60)} | {
        60: random_text(rng, 50_000)
    }
    shared_passage = " ".join(texts[2].split()[20:80])
    unique_text = random_text(rng, 100)
    clean_ids = set(texts)
    texts |= {100: None, 101: "", 102: random_text(rng, 200).replace(" ", "$$$ ")}
    texts |= {110: texts[0], 111: f"{texts[1]} and a postscript"}
    texts |= {120: f"{shared_passage}\n{unique_text}", 121: shared_passage}
    sources = ["a", "b", None]
    data = [
        (n, text, ["en", None][n % 2], sources[n % 3], len(text or "") or None)
        for n, text in texts.items()
    ]
    data += [data[5], (None, random_text(rng, 200), None, None, None)]
    docs = with_extra_columns(
        make_df(spark, SCHEMAS["documents"], data),
        "kept",
        "size",
        "n_removed",
        "token_ids",
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert extra_columns_intact(docs) and docs.columns[:5] == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        docs = materialize_table(stage(spark, docs, ""))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["quality_rules"] == Counter(
        [*clean_ids, 5, None, 110, 111, 120, 121]
    )
    assert id_counts["near_duplicates"] == Counter([*clean_ids, None, 120, 121])
    assert id_counts["substring_dedup"] == Counter([*clean_ids, None, 120])
    deduplicated = {row.doc_id: row for row in outputs["substring_dedup"]}
    assert (deduplicated[120].text, deduplicated[120].n_chars) == (
        unique_text,
        len(unique_text),
    )
    assert all(deduplicated[doc_id].text == texts[doc_id] for doc_id in clean_ids)

    # The long document makes its source the largest by far, so the other two are upsampled to their cap.
    assert {
        id_counts["source_mixture"][doc_id] for doc_id in clean_ids if doc_id % 3
    } == {3}
    assert {
        id_counts["source_mixture"][doc_id] for doc_id in clean_ids if doc_id % 3 == 0
    } == {0, 1}
    assert id_counts["sentencepiece"] == id_counts["source_mixture"]
    decoded = tokenizer.decode(
        pa.array(
            [row.token_ids for row in outputs["sentencepiece"]], pa.list_(pa.int32())
        )
    )
    assert decoded.to_pylist() == [
        deduplicated[row.doc_id].text for row in outputs["sentencepiece"]
    ]


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], []), tmp_path / "documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
