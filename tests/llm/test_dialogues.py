from callguard.llm.dialogues import perspectives, render

# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Hello"), (1, 3, "Cid", None), (1, 4, "Ann", "Bye"),
    (2, 0, "system", "Nobody came."), (None, 0, "Ann", "Lost"), (3, None, None, "é"), (3, 1500, "Bob", "x"), (3, 1500, "Bob", "x"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def plain(conversation):
    """Dialogue and trained spans of each participant, one turn after the other."""
    turns = [(t if t is not None else -1, r or "unknown", x or "") for c, t, r, x in TURNS if c == conversation]
    out = {}
    for me in {r for _, r, _ in turns} - {"system"}:
        text, spans = "", []
        for _, speaker, said in sorted(turns):
            text += {"system": "<|system|>\n", me: "<|assistant|>\n"}.get(speaker, f"<|user name={speaker}|>\n")
            start = len(text)
            text += said + "\n"
            if speaker == me:
                spans.append((start, len(text)))
        out[conversation, me] = (text, spans)
    return out


def test_each_participant_gets_the_whole_dialogue(spark):
    df = spark.createDataFrame(TURNS, SCHEMA)
    got = {(r.conversation, r.perspective): (r.text, [tuple(s) for s in r.trained_spans])
           for r in render(perspectives(df)).collect()}
    assert got == plain(1) | plain(3)
    assert render(perspectives(df.limit(0))).count() == 0


def test_turns_hold_only_their_speaker_for_training(spark):
    rows = perspectives(spark.createDataFrame(TURNS, SCHEMA)).collect()
    assert all(r.trained == (r.role == "assistant") and (r.name is None) == (r.role != "user") for r in rows)
    assert all(r.ends_at - r.starts_at == len(r.rendered) for r in rows)
