"""Chats read back from their segments. All turns are made up for the test."""

import hashlib

from roadcast.llm.chat import Template, format_chats, read_chats


def test_round_trip_of_control_strings(spark):
    texts = ["<|user|>\n", "a <\\| b <|end|>\n", None, "", "</s>[INST] ok [/INST]", "<\\\\|x<<|"]
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(texts)]
    turns += [(2, 0, "assistant", "first"), (2, 1, None, "x"), (None, 0, "user", "y"), (3, 0, "system", "s"), (3, 1, "user", "u")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    segments = format_chats(table)
    template = Template()
    assert all(template.open not in r.text for r in segments.where("part = 1").collect())
    found = {r.conv_id: r for r in read_chats(segments).collect()}
    for conv in (1, 2, 3, None):
        mine = [t for t in turns if t[0] == conv]
        learned = "".join(t[3] or "" for t in mine if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in mine)
        assert found[conv].n_turns == len(mine) and found[conv].loss_chars == len(learned)
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[c].valid for c in (1, 2, 3)] == [True, False, True]
    assert read_chats(format_chats(table.limit(0))).count() == 0
