import pytest

from dailybars.llm.documents import join_decisions, row_key
from dailybars.scratch import materialize
from tests.compare import rows
from tests.llm.made_up import documents


@pytest.mark.parametrize("once", [False, True])
def test_join_decisions_matches_rows_with_single_text_shuffle(
    spark, settings, capsys, once
):
    selected = [(None, None), (None, "nobody's"), (1, "one")]
    docs = materialize(
        documents(spark, [*selected, *selected, (1, "other"), (2, "one")])
    )
    decisions = materialize(documents(spark, selected).select(*row_key("text")))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_decisions(docs, ["text"], decisions, once).select("row.*")
        joined.explain()
        actual = rows(joined, "doc_id", "text")
    assert actual == [row for row in selected for _ in range(1 if once else 2)]
    # Expect one shuffle for the documents and one for the decisions.
    assert capsys.readouterr().out.count("Exchange") == 2
