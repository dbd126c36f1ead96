"""URL judgements and formatted conversations, over small rows made up for these tests."""

from __future__ import annotations

from moodscope.llm import chat_format, url_filter


def test_policy_and_learned_rules(spark):
    urls = [None, "no scheme", "HTTP://M.Example.ORG/es/1?x", "https://example.org/en/12", "https://notexample.org/es/1", "https://a.com/de/3#t", "x://a.com://b/fr/"]
    urls += [f"https://s{k}.example.org/es/{k}" for k in range(60)] + [f"https://s{k}.other.org/en/{k}" for k in range(60)] + ["https://new.net/es/5", "https://new.net/en/5"]
    pages = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("m.example.org", "/es/1", "example.org/es/", "block")
    assert found[3][2:] == ("example.org/en/1", "block") and found[4][2:] == ("org/", "allow") and found[5][2:] == ("com/de/", "block")
    assert found[6][:2] == ("a.com:", "//b/fr/")
    assert found[len(urls) - 2][2:] == (None, "block") and found[len(urls) - 1][2:] == (None, "allow")
    assert url_filter.filter_urls(pages.where("false")).count() == 0


def test_rules_follow_the_labels_of_documents(spark):
    ends = ["", "/", ".html", "?page=2", "#top"]
    urls = [f"https://{'cheap-pills' if k % 2 else 'garden'}.a{k}.net/en/{k}{ends[k % 5]}" for k in range(100)]
    urls += ["https://pills.new.net/fr/7000", "https://garden.new.net/fr/7001", "https://pills.new.org/fr/7002", "https://pills.new.net/about"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(k, 1 - k % 2 if k % 3 else 1, k % 2 if k % 3 == 0 else 0) for k in range(100)] + [(7002, None, None)], "doc_id long, quality int, toxic int")
    found = [r.verdict for r in url_filter.filter_urls(pages, labels=labels).orderBy("page_id").collect()]
    assert found == ["allow", "block"] * 50 + ["block", "allow", "allow", "block"]


def test_windows_keep_the_budget_and_can_be_read_back(spark):
    turns = [(1, 0, "system", "be kind")] + [(1, k, "assistant" if k % 2 else "user", f"turn {k} <|end|> <\\| " + "word " * (k % 9)) for k in range(1, 60)]
    turns += [(2, 0, "user", None), (2, 0, "user", None), (2, None, None, "first"), (3, 0, "assistant", "long " * 500), (None, 0, "user", "no conversation")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(frame, budget=120, history=30)
    read = {}
    for row in chat_format.read_back(windows).orderBy("conv_id", "window").collect():
        read.setdefault(row.conv_id, []).append(row)
    said = {conv: [(x.role, x.text) for row in found for x in row.turns] for conv, found in read.items()}
    assert said[1] == [(role, text) for conv, _, role, text in turns if conv == 1]
    assert said[2] == [("", "first"), ("user", ""), ("user", "")] and set(said) == {1, 2, 3}
    learned = [x for row in read[1] for x in row.learned]
    assert learned == [text for conv, _, role, text in turns if conv == 1 and role == "assistant"]
    assert len(read[1]) > 3 and all(row.text.startswith("<|start|>system<|message|>be kind<|end|>") for row in read[1])
    assert any(row.repeated > 1 for row in read[1])


def test_no_window_of_several_new_turns_is_over_budget(spark):
    # Made-up turns: a long system turn, one over the whole budget, and Chinese text without blanks.
    turns = [(1, 0, "system", "rule " * 60)] + [(1, k, "assistant" if k % 2 else "user", "word " * (k % 23)) for k in range(1, 80)]
    turns += [(2, 0, "system", "rule " * 150)] + [(2, k, "user", "word") for k in range(1, 9)]
    turns += [(3, k, "user", "\u4f60\u597d" * (k % 13)) for k in range(60)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokens = lambda text: (len(text) if text[:1] == "\u4f60" else len(text.split())) + 3
    windows = chat_format.format_windows(frame, budget=120, history=30).collect()
    for row in windows:
        said = [x.split("<|message|>")[1] for x in row.text.split("<|end|>")[:-1]]
        assert sum(map(tokens, said)) <= 120 or len(said) - row.repeated == 1
    assert sum(row.text.count("<|end|>") - row.repeated for row in windows) == len(turns)
    assert chat_format.format_windows(frame.where("false")).collect() == []
