"""Reference SQL (DuckDB) by query name, for checking each job against an independent engine.

Each statement reads the landed tables registered as views under their names and
returns what the job of the same name in ``gemfin.jobs`` returns. Jobs whose
result cannot be stated in SQL (streams, refreshes, exports with a fixed text
layout checked by round trip) have no entry.
"""

from __future__ import annotations

from gemfin.operators import coverage, estimates, mergers, multiplier, names, norms, position, quality, restatement, taxonomy
from gemfin.operators.measures import TASK_MEASURES_SQL
from gemfin.plans import detail, grouped, peers, release
from gemfin.sources import rules
from gemfin.sources.ledger import CURRENT_LEDGER_CTE, CURRENT_LEDGER_SQL
from gemfin.sql_parts import with_ctes

REFERENCE_SQL: dict[str, str] = {
    "ingest_ledger_extracts": CURRENT_LEDGER_SQL,
    "upsert_ledger_deliveries": CURRENT_LEDGER_SQL,
    "stream_ledger_deliveries": CURRENT_LEDGER_SQL,
    "stream_group_totals": taxonomy.TASK_GROUP_TOTALS_SQL,
    "task_measures": TASK_MEASURES_SQL,
    "task_group_totals": taxonomy.TASK_GROUP_TOTALS_SQL,
    "grouped_dataset": grouped.GROUPED_DATASET_SQL,
    "grouped_dataset_sequential": grouped.GROUPED_DATASET_SEQUENTIAL_SQL,
    "grouped_dataset_first_release": grouped.GROUPED_DATASET_FIRST_RELEASE_SQL,
    "grouped_dataset_no_population": grouped.GROUPED_DATASET_NO_POPULATION_SQL,
    "detail_year_document": detail.DETAIL_YEAR_DOCUMENT_SQL,
    "detail_dataset": detail.DETAIL_DATASET_SQL,
    "detail_dataset_amount_by_year": detail.DETAIL_AMOUNT_BY_YEAR_SQL,
    "detail_recent_csv": detail.DETAIL_RECENT_CSV_SQL,
    "detail_exact_labels": detail.DETAIL_EXACT_LABELS_SQL,
    "restatement_apportion": restatement.RESTATEMENT_APPORTION_SQL,
    "restatement_sequential": restatement.RESTATEMENT_SEQUENTIAL_SQL,
    "restatement_conservation": restatement.RESTATEMENT_CONSERVATION_SQL,
    "restatement_contributions": restatement.RESTATEMENT_CONTRIBUTIONS_SQL,
    "sequential_losses": restatement.SEQUENTIAL_LOSSES_SQL,
    "restated_population": restatement.RESTATED_POPULATION_SQL,
    "validate_boundary_rules": rules.VALIDATE_BOUNDARY_RULES_SQL,
    "split_weight_totals": rules.SPLIT_WEIGHT_TOTALS_SQL,
    "gross_up_multiplier": multiplier.GROSS_UP_MULTIPLIER_SQL,
    "gross_up_multiplier_exact": multiplier.GROSS_UP_MULTIPLIER_EXACT_SQL,
    "boundary_change_timeline": with_ctes(CURRENT_LEDGER_CTE) + coverage.BOUNDARY_CHANGE_TIMELINE_SELECT,
    **grouped.ANALYSIS_SQL,
    **detail.DETAIL_ANALYSIS_SQL,
    **quality.QUALITY_SQL,
    **taxonomy.TAXONOMY_SQL,
    **estimates.ESTIMATES_SQL,
    **peers.PEERS_SQL,
    **release.RELEASE_SQL,
    **norms.NORMS_SQL,
    "financial_position": position.FINANCIAL_POSITION_SQL,
    "merger_effects": mergers.MERGER_EFFECTS_SQL,
    "municipality_names": names.MUNICIPALITY_NAMES_SQL,
}
