"""Reply trees and their chat format."""

from tallyhouse.llm.chat import format_conversations, loss_spans, read_turns

MESSAGES = "tree long, node long, parent long, score double, role string, text string"


def test_best_branch_and_exact_round_trip(spark):
    # Made-up turns that look like marks of chat templates.
    tricky = "</s>[INST] ok [/INST] <|end|>\n <\\| \\ <\\\\/s>"
    rows = [(1, 1, None, 0.0, "user", tricky), (1, 2, 1, 0.1, "assistant", "poor"), (1, 3, 1, 0.9, "assistant", tricky),
            (1, 4, 3, None, "a\nb\\n", None), (2, 1, 2, 0.0, "user", "circle"), (2, 2, 1, 0.0, "user", "circle")]
    rows += [(3, i, i - 1 or None, 0.0, "assistant", str(i)) for i in range(1, 200)]
    got = {r["tree"]: r["conversation"] for r in format_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert [t[:2] for t in read_turns(got[1])] == [("user", tricky), ("assistant", tricky), ("a\nb\\n", "")]
    assert len(loss_spans(got[1])) == 1 and got.keys() == {1, 3}
    assert [t[1] for t in read_turns(got[3])] == [str(i) for i in range(1, 200)]


def test_messages_without_ids_are_kept(spark):
    # Made-up turns.
    rows = [(None, 1, None, 0.0, "user", "question"), (None, 2, 1, 0.0, "assistant", "answer"),
            (1, 1, None, 0.0, "user", "hello"), (1, None, 1, 0.0, "assistant", "good day")]
    got = {r["tree"]: read_turns(r["conversation"]) for r in format_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert {tree: [t[1] for t in turns] for tree, turns in got.items()} == {None: ["question", "answer"], 1: ["hello", "good day"]}
