"""Tests for the physical plan and intermediate file properties that jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from chattide.jobs import discover_jobs
from chattide.plans.dashboards import session_activity
from chattide.workspace import materialize, get_shared_folder
from tests.compare import get_physical_plan


@pytest.fixture
def plan(spark, odd_dir):
    return lambda name: get_physical_plan(discover_jobs()[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["event_parse", "chat_frame_flatten", "message_search"]
)
def test_parsing_and_search_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(r"\bExchange|Python", plan(name))


def test_records_are_parsed_once_with_unused_fields_pruned(plan):
    plan_text = plan("topic_rate_recount")
    (parse_node,) = [node for node in plan_text.splitlines() if "from_json(" in node]
    assert "Generate" in parse_node and plan_text.count("tryValidateUTF8String") == 1
    assert "username" not in plan_text


def test_session_activity_prunes_columns_and_pushes_down_channel_filter(plan):
    plan_text = plan("session_activity")
    assert "ReadSchema: struct<stream_id:string,event_time:timestamp>" in plan_text
    assert "EqualTo(channel_name,Zorvanteli)" in plan_text


def test_session_activity_pushes_down_stream_id_filter_for_large_log(
    spark_at_scale, odd_dir
):
    assert "PushedFilters: [In(stream_id" in get_physical_plan(
        session_activity(spark_at_scale, odd_dir)
    )


@pytest.mark.parametrize("name", ["latest_messages", "channel_options"])
def test_top_n_queries_avoid_full_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


def test_ranking_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_chatters_per_channel"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
