"""Malformed lines of a JSON Lines folder are written compressed and whole."""

from __future__ import annotations

from claimflow.plans.jobs import run_json_lines_folder


def test_malformed_lines_are_compressed(spark, tmp_path):
    (tmp_path / "in/claims").mkdir(parents=True)
    (tmp_path / "in/pharmacies").mkdir()
    # Made up for this test: one whole line and one without its end.
    whole = '{"id": "a", "npi": "1", "ndc": "2", "price": "3", "quantity": 1.0}'
    (tmp_path / "in/claims/a.json").write_text(f"{whole}\n{whole[:-1]}\n")
    (tmp_path / "in/pharmacies/a.csv").write_text("chain,npi\nx,1\n")
    run_json_lines_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    parts = list((tmp_path / "out/malformed").glob("part-*"))
    assert parts and all(p.name.endswith(".json.gz") for p in parts)
    assert [row["line"] for row in spark.read.json(f"{tmp_path}/out/malformed").collect()] == [whole[:-1]]
