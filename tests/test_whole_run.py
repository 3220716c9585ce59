"""The whole workload: sizes that belong together, and going on after a stop."""

from cityreach.plans import consolidate, whole_run
from cityreach.sources.tables import is_written, latest_version, read_table, write_version


def test_goes_on_after_a_stop(spark, sf0001, scratch_dir, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(consolidate, "consolidate", stop)
        try:
            whole_run.run_everything(spark, sf0001, scratch_dir)
        except RuntimeError as stopped:
            assert str(stopped) == "stopped"
    assert is_written(spark, f"{scratch_dir}/reach") and not is_written(spark, f"{scratch_dir}/consolidated")
    # what a stop amid a write leaves: a folder without its mark
    spark.range(3).write.parquet(f"{scratch_dir}/consolidated")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir}/consolidated/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).delete(mark, False)
    # complete tables aren't made again
    monkeypatch.setattr(whole_run.population, "reach_cube", stop)
    monkeypatch.setattr(whole_run.ads, "locate_ads", stop)
    sizes = {r.output: r.n_rows for r in whole_run.run_everything(spark, sf0001, scratch_dir).collect()}
    assert list(sizes) == whole_run.OUTPUTS
    assert sizes["located_ads"] + sizes["excluded_ads"] == read_table(spark, sf0001, "ad_register").count()
    assert sizes["consolidated"] == sizes["located_ads"] > 0 and sizes["ad_clusters"] >= sizes["located_ads"]
    assert spark.read.text(f"{scratch_dir}/outlines_geojson").count() == sizes["outlines"]


def test_versions_stay_and_incomplete_ones_are_passed_over(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    assert latest_version(spark, folder) is None
    first = write_version(spark.range(1), folder)
    second = write_version(spark.range(2), folder)
    assert first != second == latest_version(spark, folder) and spark.read.parquet(first).count() == 1
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{second}/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).delete(mark, False)
    assert latest_version(spark, folder) == first
    third = write_version(spark.range(3), folder)
    assert third not in (first, second) and latest_version(spark, folder) == third
