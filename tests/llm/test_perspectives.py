from donorlens.llm.perspectives import rotate_perspectives

TURNS = "conv_id long, turn long, role string, text string, part string"


# The dialogues are made up for the test.
def test_every_participant_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi", "x"), (1, 2, "bob", "Yes <|end|>?", "x"), (1, 3, "ann", None, "x"),
             (1, 1, "ann", "Hi", "x"), (2, 0, "system", "alone", "x"), (None, 0, "ann", "lost", "x"), (3, None, None, "who", "x"), (3, 0, "ann", "me", "x")]
    got = {(r.conv_id, r.speaker, r.part): r for r in rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (3, "ann", 0), (3, "ann", None)}
    row = got[1, "bob", 0]
    assert row.text == ("<|system|>\nBe kind.<|end|>\n<|user:ann|>\nHi<|end|>\n<|assistant|>\nYes < |end|>?<|end|>\n"
                        "<|user:ann|>\n<|end|>\n")
    assert [row.text[a:b] for a, b in row.trained] == ["Yes < |end|>?<|end|>\n"]
    row = got[1, "ann", 0]
    assert [row.text[a:b] for a, b in row.trained] == ["Hi<|end|>\n", "<|end|>\n"]
    assert got[3, "ann", None].trained == []


def test_long_dialogues_come_in_parts_that_open_with_what_came_before(spark):
    turns = [(1, 0, "system", "Be brief.", "x")] + [(1, i, "ann" if i % 2 else "bob", f"no. {i}", "x") for i in range(1, 1024)]
    got = {(r.speaker, r.part): r for r in rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()}
    assert set(got) == {(s, p) for s in ("ann", "bob") for p in range(2)}
    trained = [r.text[a:b] for r in got.values() for a, b in r.trained]
    assert sorted(trained) == sorted(f"no. {i}<|end|>\n" for i in range(1, 1024))
    for (speaker, part), row in got.items():
        shown = [0, *range(256, 1024)] if part else range(512)
        names = {turn: role for _, turn, role, *_ in turns}
        head = lambda i: "<|system|>" if i == 0 else "<|assistant|>" if names[i] == speaker else f"<|user:{names[i]}|>"
        assert row.text == "".join(f"{head(i)}\n{turns[i][3]}<|end|>\n" for i in shown)
    assert rotate_perspectives(spark.createDataFrame([], TURNS)).count() == 0
