"""Compare the result of each built-in query with its equivalent SQL."""

import pytest

from govlake.equivalent_sql import load_library_statements
from govlake.model.sections import CONFIGURATION, HEADER, MCP_SERVERS
from govlake.model.tables import NATURAL_KEY
from govlake.plans.feeds import ASSESSMENT_FIELDS
from govlake.queries import discover_queries
from tests.comparing import assert_matches_sql, row_multiset, data_folder
from tests.scrambling import write_scrambled_copy

QUERIES = discover_queries()
STATEMENTS = load_library_statements()

# Hash values are implementation-defined, but must match between two rows if and only if their input columns match.
HASH_COLUMN_INPUTS = {
    "load_agents": {"record_hash": HEADER.fields, "agent_internal_id": NATURAL_KEY},
    "load_configurations": {"record_hash": CONFIGURATION.fields},
    "load_mcp_servers": {"source_hash": MCP_SERVERS.fields},
    "load_risk_assessments": {"record_hash": ASSESSMENT_FIELDS},
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Return the path to a copy of the sample data with extra nulls, ties, duplicates and card type mismatches."""
    data_dir = tmp_path_factory.mktemp("scrambled")
    write_scrambled_copy(data_folder("sf0.01"), data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame a job writes, including intermediate results."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize("statement", STATEMENTS)
def test_query_matches_equivalent_sql(spark, inputs, capsys, written_plans, statement):
    query_name = statement.removesuffix("_fixed_columns")
    query_df = QUERIES[query_name](spark, inputs)
    result = query_df.toArrow()
    assert result.num_rows > 0
    assert_matches_sql(
        result, STATEMENTS[statement], inputs, all_columns=query_name == statement
    )
    for hash_column, input_columns in HASH_COLUMN_INPUTS.get(query_name, {}).items():
        assert result[hash_column].null_count == 0
        assert (
            len(row_multiset(result, hash_column))
            == len(row_multiset(result, *input_columns))
            == len(row_multiset(result, hash_column, *input_columns))
        )

    query_df.select("*").explain()
    for plan in (*written_plans, capsys.readouterr().out):
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        json_parse_nodes = [
            node
            for node in plan.splitlines()
            if "from_json" in node and "payload_json_text" in node
        ]
        # Exclude validation, which re-parses only non-object payloads to determine the failure reason.
        assert sum("valid_json" not in node for node in json_parse_nodes) <= 1


def test_merge_reuses_min_existing_id_or_assigns_new_id(spark, inputs):
    id_columns = [*NATURAL_KEY, "agent_internal_id"]
    delivered_keys = row_multiset(
        QUERIES["detect_source_changes"](spark, inputs), *NATURAL_KEY
    )
    assigned_ids = row_multiset(
        QUERIES["assign_internal_ids"](spark, inputs), *id_columns
    )
    merged_ids = row_multiset(
        QUERIES["merge_agent_history"](spark, inputs).where(
            "trim(source_system) != ''"
        ),
        *id_columns
    )
    assert {row for row in merged_ids if row[:2] in delivered_keys} == {
        row for row in assigned_ids if row[:2] in delivered_keys
    }
