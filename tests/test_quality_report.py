"""CSV deliveries keep every value and the load order; the quality report repeats the figures of its parts."""

from __future__ import annotations

import pytest

from arrears import reports
from arrears.sources.raw import RAW_COLUMNS, read_raw
from tests.conftest import sf_dir


def test_csv_values_and_order_survive(spark, tmp_path):
    # Made up for the test: quotes, commas, backslashes, line breaks and a price that does not parse.
    first = ('campaign_id,campaign_name,channel,strategy_version,start_at,target_definition,end_at\n'
             'C1,"a ""quoted"", name",CALL,v1,2026-01-01 00:00:00,"DPD>=30\nor more",\n'
             'C2,back\\slash,"",v1,01/02/2026, ,\n')
    second = first.splitlines()[0] + '\nC3,"नाम\\",SMS,v2,,,\n'
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "b.csv").write_text(second, encoding="utf-8")
    (tmp_path / "files" / "a.csv").write_text(first, encoding="utf-8")
    counts = reports.csv_delivery_import(spark, {"raw_campaigns": str(tmp_path / "files")}, str(tmp_path / "loaded"))
    by_column = {r.column_name: (r.rows, r.filled_values, r.rejected_values) for r in counts.collect()}
    assert by_column["start_at"] == (3, 2, 1) and by_column["target_definition"] == (3, 1, 0)
    assert by_column["channel"] == (3, 2, 0) and list(by_column) == RAW_COLUMNS["raw_campaigns"]
    rows = read_raw(spark, str(tmp_path / "loaded"), "raw_campaigns").orderBy("_row_id").collect()
    assert [r.campaign_name for r in rows] == ['a "quoted", name', "back\\slash", "नाम\\"]
    assert rows[0].target_definition == "DPD>=30\nor more" and all(r._ingested_at for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_repeats_the_figures_of_its_parts(spark, scale):
    src = sf_dir(scale)
    rows = reports.data_quality_report(spark, src).collect()
    assert [(r.section_no, r.dataset) for r in rows] == sorted((r.section_no, r.dataset) for r in rows)
    got = {(r.section, r.dataset, r.measure): r.value for r in rows}
    assert len(got) == len(rows) and {r.section_no for r in rows} == set(range(1, 10))
    for name in ("record_reconciliation", "borrower_mismatch_rates", "master_conflict_rates", "timezone_impact",
                 "payment_cleaning_impact", "targeting_quality", "account_status_history_checks"):
        for part in getattr(reports, name)(spark, src).collect():
            values = part.asDict()
            of = values.pop("dataset", values.pop("entity", "all"))
            for measure, value in values.items():
                if not isinstance(value, str):
                    assert got[name, of, measure] == (None if value is None else pytest.approx(float(value)))
    assert got["duplicate_payment_references", "all", "duplicate_payment_reference_groups"] == \
        reports.duplicate_payment_references(spark, src).count()
    assert got["call_link_integrity", "call_attempts", "rows_checked"] == reports.clean_call_attempts(spark, src).count()
