"""Queries against their reference SQL on the small and the odd tables
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from frame_rows import duck_rows, rows_of
from tessera.plans import access_log, college, graph, matrix, ranges, survival, textmining

CASES = [
    (access_log, "client_ip_lines"), (access_log, "client_hit_counts"),
    (access_log, "busiest_clients_strict"), (access_log, "busiest_clients_ranked"), (access_log, "client_hits_by_day"),
    (access_log, "client_visits"), (access_log, "client_peak_hour"), (access_log, "late_line_share"), (access_log, "access_log_table"),
    (access_log, "daily_traffic_report"),
    (college, "college_slice"), (college, "college_slice_outstate_range"), (college, "college_outstate_range"),
    (college, "college_top_grad_rate"), (college, "college_grad_rate_at_least_80"), (college, "college_sorted"),
    (college, "college_profile"), (matrix, "submatrix_select"),
    (ranges, "range_product"), (ranges, "leibniz_series"), (ranges, "range_jobs_folded"), (ranges, "range_expand"),
    (graph, "page_titles"), (graph, "page_links"), (graph, "link_graph_build"), (graph, "weighted_edges"),
    (graph, "rank_step"), (graph, "rank_state_load"), (graph, "rank_state_report"), (graph, "wanted_pages"),
    (survival, "survival_records"), (survival, "survival_risk_table"), (survival, "km_cohort_curve"),
    (survival, "km_event_table"), (survival, "km_stratified"), (survival, "km_median"), (survival, "km_plot_points"),
    (survival, "km_censor_marks"), (survival, "cumulative_hazard"), (survival, "nelson_aalen_hazard"),
    (survival, "survival_time_profile"), (textmining, "corpus_clean"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    got = rows_of(getattr(module, name)(spark, data_dir))
    expected = duck_rows(data_dir, getattr(module, name.upper() + "_SQL"))
    assert got == expected
