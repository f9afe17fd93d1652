import pytest

from leadledger.llm.chat_format import best_paths, format_chats, learned_texts, read_chat

SCHEMA = "tree long, node long, parent long, score double, role string, text string, leaf string"


def chats(spark, rows, **options):
    messages = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    found = format_chats(best_paths(messages, **options))
    return {(r.tree, r.leaf): r for r in found.select(
        "tree", "leaf", "chat", read_chat(found.chat).alias("turns"),
        learned_texts(found.chat, found.loss_spans).alias("learned")).collect()}


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, None, "user", "q"), (1, 2, 1, 0.2, "assistant", "poor"), (1, 3, 1, 0.9, "assistant", "good"),
            (1, 4, 3, 0.9, "user", "more"), (1, 5, 2, 0.5, "user", "why"), (2, 9, 7, 1.0, "user", "parent is missing"),
            (3, 1, 2, 0.0, "user", "a circle"), (3, 2, 1, 0.0, "user", "a circle")]
    got = chats(spark, rows)
    assert set(got) == {(1, 4), (2, 9)}
    assert got[1, 4].chat == ("<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
                              "<|im_start|>user\nmore<|im_end|>\n")
    assert got[1, 4].learned == ["good"]
    assert set(chats(spark, rows, branches=2)) == {(1, 4), (1, 5), (2, 9)}


# control strings inside texts, made up for the test
@pytest.mark.parametrize("text", ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<<|", "|", "<", "",
                                  "a\\", None, "é😀<|", "\n"])
def test_texts_and_roles_come_back(spark, text):
    rows = [(1, 1, None, 0.0, text, text), (1, 2, 1, 0.0, "assistant", text), (1, 3, 2, 0.0, "a%0A\n%25", text),
            (1, 4, 3, 0.0, "assistant", text)]
    row = chats(spark, rows)[1, 4]
    text = text or ""
    assert [tuple(t) for t in row.turns] == [(text, text), ("assistant", text), ("a%0A\n%25", text), ("assistant", text)]
    assert row.learned == [text, text]
    assert row.chat.count("<|im_end|>\n<|im_start|>") == 3


def test_long_thread_and_empty_table(spark):
    got = chats(spark, [(5, i, i - 1 or None, 0.0, "user", str(i)) for i in range(1, 301)])
    assert [t.text for t in got[5, 300].turns] == [str(i) for i in range(1, 301)]
    assert chats(spark, []) == {}
