"""Tests for the command-line interface."""

import json
import shutil

from counterhand.cli import main
from tests.support import at, collect_sorted_rows, write_tables

# Synthetic CSV inputs for a minimal shop.
SPREADSHEETS = {
    "catalog": 'title\nVelnor Laptop,,,"52,990",,,,,\nVelnor Laptop,,,"1,21,990",,,,,\nbroken\n',
    "faq": "device,question,answer\nMouse,How do I clean my mouse?,With a cloth.\n",
    "intents": (
        "intent,text\nBuy_info,I want a laptop\nBuy_info,a laptop under Rs. 5\n"
        "Q_A,how do I clean it\nQ_A,how does a mouse work\n"
    ),
    "questions": "is there a laptop under 2 kg\n",
    "dictionary": "label,phrase\nbrand,Velnor\nproduct_type,laptop\n",
    "comparators": "phrase,op\nunder,below\n",
}


def test_lists_jobs_with_descriptions(capsys):
    main(["list"])
    assert (
        "request_search              The five cheapest matches"
        in capsys.readouterr().out
    )


def test_builds_assistant_from_csv_files(spark, tmp_path):
    data_arg = f"--data={tmp_path}/data"
    artifacts_arg = f"--artifacts={tmp_path}/built"
    for kind, content in SPREADSHEETS.items():
        (tmp_path / f"{kind}.csv").write_text(content)
        main(["import", kind, f"--csv={tmp_path}/{kind}.csv", data_arg])
    main(["build", data_arg, artifacts_arg])

    texts = ["I want a Velnor laptop under Rs. 60000", "how do I clean a mouse"]
    requests = [
        (n, at(0), json.dumps({"input_string": text})) for n, text in enumerate(texts)
    ]
    requests_dir = write_tables(tmp_path / "asked", {"web_requests": requests})
    main(
        [
            "run",
            "answer_requests",
            f"--data={requests_dir}",
            artifacts_arg,
            f"--output={tmp_path}/output",
        ]
    )
    search_row, faq_row = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/result")
    )
    assert search_row[3:5] == ("search", 1) and faq_row[3:] == (
        "faq",
        None,
        "With a cloth.",
    )
