from __future__ import annotations

from adlens.sources.dictionaries import app_dictionary, read_app_dir_text, read_stop_words_text, stop_word_set


def test_raw_dictionary_files_keep_line_order(spark, scratch):
    # made-up dictionary lines: a long first file and a short second file
    with open(f"{scratch}/a.txt", "w", encoding="utf-8") as fh:
        for i in range(5000):
            fh.write(f"1\tname{i}\tx\ty\tapp{i % 100}\tz\n")
        fh.write("short\tline\n\n")
    with open(f"{scratch}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("1\tLAST\tx\ty\tapp7\tz\n1\t\tx\ty\t\tz\n")
    got = {r["appid"]: r["appname"] for r in app_dictionary(read_app_dir_text(spark, scratch)).collect()}
    assert got["app7"] == "LAST"
    assert got["app8"] == "name4908"
    assert got[""] == ""
    assert len(got) == 101


def test_raw_stop_words_are_verbatim(spark, scratch):
    with open(f"{scratch}/stop.txt", "w", encoding="utf-8") as fh:
        fh.write("the\nthe\ntv \nNEWS\n\n")
    words = sorted(r["word"] for r in stop_word_set(read_stop_words_text(spark, f"{scratch}/stop.txt")).collect())
    assert words == ["", "NEWS", "the", "tv "]
