"""Landing and lookup audits against their SQL statements, run in DuckDB."""

import pytest
from holdfast.plans import landing_audits as la


def test_missing_store_dumps_finds_gaps(spark, tmp_path):
    import datetime as dt

    # Made-up dumps of one store with two gaps.
    from rows import landing_df, sale

    days = [dt.date(2024, 2, d) for d in (1, 2, 5, 7)]
    folder = tmp_path / "t"
    landing_df(spark, [sale(f"S{i}", 1, "V", d, line=i) for i, d in enumerate(days)]).write.parquet(
        str(folder / "sale_landing.parquet")
    )
    got = {(r["store_id"], r["batch_date"]) for r in la.missing_store_dumps(spark, str(folder)).collect()}
    assert got == {("S1", dt.date(2024, 2, d)) for d in (3, 4, 6)}


def test_quality_profile_spreads_a_larger_landing_over_more_tasks(spark, tmp_path, monkeypatch):
    import datetime as dt

    from rows import landing_df, sale

    day = dt.date(2024, 2, 1)
    rows = [sale(f"S{i // 2}", 1, None if i == 5 else "V", day, line=i // 4) for i in range(12)]
    landing_df(spark, rows).write.parquet(str(tmp_path / "sale_landing.parquet"))
    monkeypatch.setattr(la, "ROWS_A_TASK", 2)
    profile = la.landing_quality_profile(spark, str(tmp_path))
    assert "sale_id#" in (plan := profile._jdf.queryExecution().executedPlan().toString()) and ", 7), REPARTITION_BY_NUM" in plan
    got = profile.first()
    assert (got.rows, got.distinct_rows, got.null_vendor, got.distinct_sales, got.incomplete) == (12, 7, 1, 6, 1)
