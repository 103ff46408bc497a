"""The command-line jobs on Parquet paths give what the library functions give."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from captionprep.operators.corpus import attach_scores, project_columns
from captionprep.plans import cli
from captionprep.sources.parquet import read_table


def path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_then_attach_scores_then_profile(spark, sf0001, tmp_path):
    merged = str(tmp_path / "merged")
    cli.main(["merge", path(sf0001, "translated_main"), path(sf0001, "translated_additional"),
              "--output", merged, "--partitions", "4"], spark=spark)
    out = spark.read.parquet(merged)
    main = read_table(spark, sf0001, "translated_main")
    both = main.unionByName(read_table(spark, sf0001, "translated_additional"), allowMissingColumns=True)
    assert out.count() == both.select("URL", "TEXT").distinct().count()
    assert out.columns == main.columns
    with pytest.raises(Exception):
        cli.main(["merge", path(sf0001, "translated_main"), path(sf0001, "translated_additional"),
                  "--output", merged], spark=spark)

    scored = str(tmp_path / "scored")
    cli.main(["attach-scores", merged, path(sf0001, "aesthetic_scores"), "--output", scored], spark=spark)
    scores = project_columns(read_table(spark, sf0001, "aesthetic_scores"), ["hash", "prediction"])
    assert rows(spark.read.parquet(scored)) == rows(attach_scores(out, scores))

    report = str(tmp_path / "profile")
    cli.main(["profile", merged, "--output", report], spark=spark)
    got = {(r.field, r.lo): r.n for r in spark.read.parquet(report).collect()}
    assert len(got) == 16 and got[("rows", None)] == out.count()
    assert got[("WIDTH", 0)] == out.where(F.col("HEIGHT").between(0, 128)).count()


def test_similarity_of_an_embedding_folder(spark, tmp_path):
    root = tmp_path / "emb"
    rng = np.random.default_rng(3)
    for variant in ["original", "translated"]:
        for modality in ["img", "text"]:
            sub = root / variant / f"{modality}_emb"
            sub.mkdir(parents=True)
            np.save(sub / f"{modality}_emb_0.npy", rng.standard_normal((23, 4)).astype(np.float16))
    report = str(tmp_path / "report")
    cli.main(["similarity", str(root), "--output", report], spark=spark)
    got = spark.read.parquet(report).collect()
    assert sorted((r.variant, r.percent) for r in got) == [
        (v, p) for v in ["original", "translated"] for p in range(10, 100, 10)
    ]
