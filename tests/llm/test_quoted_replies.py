"""Conversations from quoted replies. The messages are made up for the test."""

import random

from payscope.llm.quoted_replies import conversations

SCHEMA = "message_id long, role string, body string, depth string"


def path(got, i):
    """Ids from the first message of the conversation to message ``i``."""
    return [*(path(got, got[i].parent_id) if got[i].parent_id else []), i]


def test_replies_are_linked_ordered_and_without_quotes(spark):
    rows = [
        (1, "user", "Hello  there\nfriend", "x"),
        (2, "user", "Hello there friend", "x"),
        (3, "assistant", "> hello there\n> friend\n\nHi!", "x"),
        (4, "user", ">> Hello there friend\n> Hi!\nHow are you?", "x"),
        (5, "user", "> > Hello there friend\n > Hi!\nAnother branch", "x"),
        (6, "assistant", "> > Hi!\n> How are you?\nFine", "x"),
        (7, None, "> never said\nAlone", "x"),
        (8, "user", None, None),
        (None, "user", "no id", None),
        (9, "user", "> Fine", None),
    ]
    got = {r.message_id: r for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all((r.conversation_id, r.depth) == (path(got, i)[0], len(path(got, i)) - 1) for i, r in got.items())
    assert {i: path(got, i) for i in got} == {
        1: [1], 2: [2], 3: [2, 3], 4: [2, 3, 4], 5: [2, 3, 5], 6: [2, 3, 4, 6], 7: [7], 8: [8],
        9: [2, 3, 4, 6, 9],
    }
    assert got[6].text == "Fine" and got[6].turn == "<|assistant|>\nFine" and got[6].depth == 3
    assert got[3].parent_id == 2 and got[3].conversation_id == 2


def test_a_passage_that_all_quote(spark):
    rows = [(i * 40_000, "user", "same" if i % 2 == 0 else "> same\nreply", "x") for i in range(60)]
    got = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.parent_id == r.message_id - 40_000 for r in got if r.depth) and sum(r.depth for r in got) == 30


def test_empty_table(spark):
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_replies_that_quote_parts(spark):
    rows = [
        (1, "user", "First point\n\nSecond point\n\nThird point", "x"),
        (2, "user", "Second point", "x"),
        (3, "user", "> Second point\nOnly this one", "x"),
        (4, "user", "> First point\nYes\n\n> Third point\nNo", "x"),
        (5, "user", "> > Third point\n> No\nWhy not?", "x"),
        (6, "user", "> First point\n> Second point\n> Third point\nBlank lines lost", "x"),
        (7, "user", "> > First point\nNo\n> No", "x"),
        (8, "user", "> > Third point\n> No\nAgain", "x"),
        (9, "user", "> Third point\n> \n> never said\nPartly known", "x"),
    ]
    got = {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: None, 2: None, 3: 2, 4: 1, 5: 4, 6: 1, 7: 4, 8: 4, 9: 1}


def test_common_passages_decide_like_rare_ones(spark):
    # every reply is compared with all earlier messages, by the rule itself
    pick = random.Random(5)
    rows, seen, expected = [], [], {}
    for i in range(400):
        own, quote, deep = ({f"w{int(pick.random() ** 3 * 60)}" for _ in range(pick.randint(0, 3))} for _ in range(3))
        level = lambda texts, mark: "\n\n".join(f"{mark}{t}" for t in sorted(texts))
        rows.append((i, "user", "\n\n".join([level(deep, "> > "), level(quote, "> "), level(own, "")]), "x"))
        own, quote, deep = (t | ({" ".join(sorted(t))} if t else set()) for t in (own, quote, deep))
        best = max(((len(quote & o), len(deep & q), j) for j, (o, q) in enumerate(seen) if quote & o), default=None)
        expected[i] = best and best[2]
        seen.append((own, quote))
    got = {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_rows_of_a_long_chain_stay_small(spark):
    rows = [(i, "user", f"> word{i - 1}\nword{i}", "x") for i in range(1, 301)]
    got = conversations(spark.createDataFrame(rows, SCHEMA))
    assert not [f.name for f in got.schema if f.dataType.typeName() == "array"]
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in got.collect()) == [(i, 1, i - 1) for i in range(1, 301)]
