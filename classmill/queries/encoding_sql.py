"""DuckDB reference queries for :mod:`.encoding`."""

from classmill.operators.prepare import Roles
from classmill.queries.datasets import (
    BOARD_ROLES,
    BOARD_FAILURE_TASK,
    OUTCOME_TASK,
    SHIPMENT_ROLES,
)
from classmill.queries.encoding import INDEXED_FEATURES, ONE_HOT_FEATURES
from classmill.queries.shared_sql import (
    category_sql,
    unpivot_categories_sql,
    finite_sql,
    labelled_sql,
    median_sql,
    vocabulary_sql,
)

_LABELLED_SHIPMENTS_SQL = labelled_sql("shipments", OUTCOME_TASK)
_LABELLED_BOARDS_SQL = labelled_sql("board_tests", BOARD_FAILURE_TASK)


def _levels(labelled: str, roles: Roles) -> str:
    """Build SQL for the vocabularies, adding each categorical feature's 1-based position as ``place``."""
    return f"""(
        SELECT *, list_position({list(roles.categorical)}, feature) AS place
        FROM {vocabulary_sql(labelled, roles.categorical)})"""


def _encoded_features_sql(
    passthrough_columns: str, source: str, labelled: str, roles: Roles
) -> str:
    """Build SQL that encodes ``source`` rows as ``features``, using medians and vocabularies fitted on ``labelled``."""
    numeric_exprs = [
        f"coalesce({finite_sql(name)}, medians[{position}], 0)"
        for position, name in enumerate(roles.numeric, 1)
    ]
    return f"""
        SELECT {passthrough_columns}, [{", ".join(numeric_exprs)}] || [(texts[l.place] = l.category)::DOUBLE FOR l IN levels] AS features
        FROM (SELECT *, [{", ".join(map(category_sql, roles.categorical))}] AS texts FROM {source}),
            (SELECT [{", ".join(map(median_sql, roles.numeric))}] AS medians FROM {labelled}),
            (SELECT list(struct_pack(place, category) ORDER BY place, category_index) AS levels
             FROM {_levels(labelled, roles)})"""


CATEGORY_INDEX_SQL = (
    f"SELECT * FROM {vocabulary_sql(_LABELLED_SHIPMENTS_SQL, INDEXED_FEATURES)}"
)

ONE_HOT_SQL = f"""
    WITH vocabulary AS {vocabulary_sql(_LABELLED_SHIPMENTS_SQL, ONE_HOT_FEATURES)}
    SELECT row_id, feature, (SELECT count(*) FROM vocabulary v WHERE v.feature = cells.feature)::INT AS width,
        category_index AS hot_slot
    FROM {unpivot_categories_sql(_LABELLED_SHIPMENTS_SQL, ONE_HOT_FEATURES, "row_id, trains")} cells LEFT JOIN vocabulary USING (feature, category)
    WHERE NOT trains"""

BOARD_FEATURES_SQL = _encoded_features_sql(
    "test_id, if(trains, 'train', 'test') AS side, failed AS label",
    _LABELLED_BOARDS_SQL,
    _LABELLED_BOARDS_SQL,
    BOARD_ROLES,
)

SHIPMENT_FEATURE_LAYOUT_SQL = f"""
    SELECT unnest(range({len(SHIPMENT_ROLES.numeric)}))::INT AS slot, unnest({list(SHIPMENT_ROLES.numeric)}) AS term
    UNION ALL
    SELECT ({len(SHIPMENT_ROLES.numeric) - 1} + row_number() OVER (ORDER BY place, category_index))::INT,
        feature || '=' || category
    FROM {_levels(_LABELLED_SHIPMENTS_SQL, SHIPMENT_ROLES)}"""

REQUEST_FEATURES_SQL = _encoded_features_sql(
    "request_id",
    "(SELECT DISTINCT * FROM score_requests)",
    _LABELLED_SHIPMENTS_SQL,
    SHIPMENT_ROLES,
)
