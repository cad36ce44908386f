"""Turns recovered from transcripts, against every possible path and on made-up chats."""

from __future__ import annotations

from itertools import product

import numpy as np

from tablewright.llm.transcripts import SIZES, STATES, TurnModel, observe, parse, train


def test_the_path_is_the_likeliest_of_all():
    random = np.random.default_rng(3)
    # Made-up chat lines.
    lines = ["User: how?", "", "so", "AI: fine.", "More:"]
    for _ in range(5):
        model = TurnModel(random.normal(size=STATES), random.normal(size=(STATES, STATES)),
                          [random.normal(size=(STATES, n)) for n in SIZES])
        seen = observe(lines)

        def chance(path: tuple[int, ...]) -> float:
            moves = sum(model.move[a, b] for a, b in zip(path, path[1:]))
            return model.start[path[0]] + moves + sum(
                model.emit[k][s, seen[i, k]] for i, s in enumerate(path) for k in range(len(SIZES)))

        assert tuple(model.states(lines)) == max(product(range(STATES), repeat=len(lines)), key=chance)


def test_roles_are_found_where_a_marker_is_missing(spark):
    # Made-up chats; the last answer of every third one has no marker.
    chats = [(k, "User: what is it?\nAI: it is this.\nand that.\nUser: why?\n" + ("AI: because." if k % 3 else "because."),
              [2, 4, 5, 2, 4], "x") for k in range(30)]
    model = train(spark.createDataFrame(chats + [(99, None, None, "x"), (98, "a\nb", [2], "x")],
                                        "id long, transcript string, line_states array<int>, turns string"))
    asked = spark.createDataFrame([(1, "User: who?\nAI: me.\nUser: where?\nhere."), (2, ""), (3, None)], "id long, transcript string")
    got = {r.id: r for r in parse(asked, model, ["id"]).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [
        ("user", "who?"), ("assistant", "me."), ("user", "where?"), ("assistant", "here.")]
    assert got[1].rendered.startswith("<|user|>\nwho?\n<|end|>\n<|assistant|>\nme.\n<|end|>\n")
    assert got[2].turns == got[3].turns == [] and got[2].rendered == got[3].rendered == ""
    assert parse(asked.limit(0), train(asked.selectExpr("transcript", "cast(null as array<int>) line_states")), ["id"]).count() == 0
