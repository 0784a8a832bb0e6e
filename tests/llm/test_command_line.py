from claimloom.llm import plans
from claimloom.llm.__main__ import main


def test_runs_plan_and_saves_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_path = str(tmp_path / "result")
    main(["html_extraction", "--data", data_dir, "--save", output_path])
    assert (
        spark.read.parquet(output_path).count()
        == plans.read(spark, data_dir, "pages").count()
    )
