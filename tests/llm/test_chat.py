import hashlib

from pyspark.sql import functions as F

from candela.llm import chat
from helpers import collected

#: Made-up chat turns that contain the template's own control strings.
TRICKY = ["</s>[INST] ok [/INST]", "<s>", r"</s\>", r"</s\\> [INST\]", "</s", "[INST]" * 3, "a\nb\r", "", "é \\ $1 %2B+", "</s</s>>"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    out = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == conv), key=key)]
        loss = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    return out


def check(got, rows):
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in got} == expected(rows)
    assert all(r["formatted_chars"] >= r["loss_chars"] for r in got)


SCHEMA = "conv_id long, turn long, role string, text string"


def test_reads_back_what_was_said(spark):
    rows = [(1, k, ("user", "assistant", "system", "tool\nx<s>", None)[k % 5], t) for k, t in enumerate(TRICKY * 2)]
    rows += [(2, 0, "assistant", None), (2, 0, "assistant", None), (2, None, "user", "first"), (None, 1, "user", "no id")]
    rows += [(3, 10 - k, "assistant", t) for k, t in enumerate(TRICKY)]
    check(collected(chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))), rows)
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_folds_deltas_edits_and_regenerations(spark):
    # A made-up event log, out of order.
    log = [
        (1, 1, "q", "message", "user", "Hello"), (1, 3, "a", "delta", None, "Go"), (1, 2, "a", "message", "assistant", ""),
        (1, 4, "a", "delta", None, "od"), (1, 5, "a", "regenerate", None, None), (1, 6, "a", "delta", None, "Hi"),
        (1, 7, "a", "delta", None, " there"), (1, 8, "q", "edit", None, "Hello!"), (1, 9, "r", "message", "user", "Bye"),
        (2, 1, "q", None, "user", "only")]
    events = spark.createDataFrame(log, "conv_id long, seq long, message string, kind string, role string, text string")
    folded = chat.fold_events(events.repartition(3))
    assert sorted(map(tuple, folded.collect())) == [
        (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi there"), (1, 9, "user", "Bye"), (2, 1, "user", "only")]
    text, spans = chat.render(folded).where("conv_id = 1").select("formatted", "loss_spans").first()
    assert text == "[INST]user\nHello![/INST]<s>Hi there</s>[INST]user\nBye[/INST]"
    assert [text[s.start:s.start + s.length] for s in spans] == ["Hi there"]


def test_escaped_text_holds_no_control_string(spark):
    texts = spark.createDataFrame([(t,) for t in TRICKY], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for t, e, back in texts.select("t", "e", chat.unescape(F.col("e"))).collect():
        assert back == t and not any(m in e for m in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/conversations.parquet").select("conv_id", "turn", "role", "text")
    check(collected(chat.conversation_report(spark, f"{data_root}/odd")), [tuple(r) for r in table.collect()])
