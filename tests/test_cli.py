"""Test the CLI end to end, from argument parsing to written output."""

import json
from datetime import datetime, timedelta

import pytest
from shelflists.cli import main
from shelflists.incremental.archive import LoanArchive
from tests.library import JUNE, marc
from tests.support import read_feed_documents


def run(command, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([*command.split(), *flags])


def test_nightly_jobs_end_to_end(spark, library, tmp_path):
    library.title(1, marc(title="Salt", author="Ode"))
    library.loan(library.copy(1, circ_modifier="Kit"))
    library.loan(library.copy(2))
    library.add("trigger_event", event_def=7, template_output=None, run_time=JUNE)
    bucket = library.bucket("alllast14daytopcirc", stored=[9])
    kits_list_type = {
        "name": "alllast14daytopcirc",
        "family": "top",
        "level": "consortium",
        "modifier": {"one_of": ["Kit"]},
    }
    config_path = tmp_path / "types.json"
    config_path.write_text(json.dumps([kits_list_type]))
    paths = {"source": tmp_path / "snapshot", "target": tmp_path / "lists"}

    run("snapshot", source=library.write(), output=paths["source"])
    run(
        "refresh",
        **paths,
        log=tmp_path / "log",
        as_of="2016-07-01",
        list_types=config_path,
    )
    run("refresh-branches", **paths, log=tmp_path / "log")
    run("prune", **paths)
    run("feed", **paths, output=tmp_path / "feed")
    run(
        "notices",
        source=paths["source"],
        today="2016-06-21",
        output=tmp_path / "notices",
    )
    run("archive", source=paths["source"], target=tmp_path / "archive")
    run(
        "query idle_titles",
        source=paths["source"],
        as_of="2017-01-01",
        output=tmp_path / "idle",
    )

    expected_entry = {"record": 1, "rank": 1, "title": "Salt", "author": "Ode"}
    assert read_feed_documents(tmp_path / "feed") == {bucket: [expected_entry]}
    [notices_file] = (tmp_path / "notices").glob("7_2016-06-20_*.xml")
    assert notices_file.read_text().endswith("<file type='notice'></file>")
    assert LoanArchive(spark, str(tmp_path / "archive")).read().count() == 2
    assert spark.read.parquet(str(tmp_path / "idle")).count() == 2


def test_stream_output_is_readable_by_feed_command(library, tmp_path):
    library.loan(library.copy(1), checkin_scan_time=JUNE)
    bucket = library.bucket("recentreturned", stored=[9])
    catalog = library.catalog()
    catalog["circulation"].write.parquet(str(tmp_path / "inbox/circulation"))
    paths = {"source": catalog.folder, "target": tmp_path / "lists"}

    run(
        "stream",
        job="loan-lists",
        **paths,
        inbox=tmp_path / "inbox",
        as_of="2016-07-01",
    )
    run("feed", **paths, output=tmp_path / "feed")
    assert read_feed_documents(tmp_path / "feed") == {
        bucket: [{"record": 1, "rank": 1}]
    }


def test_custom_list_type_is_refreshed_as_of_now_pruned_and_exported_in_rank_order(
    library, tmp_path
):
    for record, n_loans in {1: 1, 2: 3, 3: 2}.items():
        library.loan(
            library.copy(record), n_loans, xact_start=datetime.now() - timedelta(days=1)
        )
    library.loan(
        library.copy(4), times=9, xact_start=datetime.now() - timedelta(days=15)
    )
    bucket = library.bucket("hits")
    config_path = tmp_path / "types.json"
    config_path.write_text(
        json.dumps([{"name": "hits", "family": "top", "level": "consortium"}])
    )
    options = {"target": tmp_path / "lists", "list_types": config_path}

    run(
        "refresh --dry-run",
        source=library.write(),
        log=tmp_path / "log",
        as_of="now",
        **options,
    )
    assert not options["target"].exists()
    run("refresh", source=library.write(), log=tmp_path / "log", as_of="now", **options)
    library.rows["item_copy"][2]["circulate"] = False
    run("prune", source=library.write(), **options)
    run("feed", source=library.write(), output=tmp_path / "feed", **options)
    assert [
        entry["record"] for entry in read_feed_documents(tmp_path / "feed")[bucket]
    ] == [2, 1]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("", "COMMAND"),
        ("refresh --source=a --target=b --as-of=2016-07-01", "required: --log"),
        ("refresh --source=a --target=b --log=c --as-of=soon", "not a time"),
        (
            "refresh --source=a --target=b --log=c --as-of=2016-07-01T00:00Z",
            "without a zone",
        ),
        (
            "refresh-branches --source=/no/such/folder --target=b --log=c",
            "lacks the tables",
        ),
        ("refresh-branches --source= --target=b --log=c", "cannot be empty"),
        (
            "refresh-database --connection=/no/such.json --log=c --as-of=2016-07-01",
            "such.json",
        ),
        (
            "prune --source=/no/such/folder --target=b",
            "bucket_item.parquet does not exist",
        ),
        ("snapshot --output=a", "either --source or --connection"),
        ("stream --job=loan-lists --source=a --inbox=b --target=c", "needs --as-of"),
        ("query nothing --source=a", "invalid choice"),
        ("query route_lists --source=a --as-of=2016-07-01", "takes no as-of time"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err


def test_existing_output_is_not_overwritten(library, capsys):
    source_dir = library.write()
    with pytest.raises(SystemExit):
        run("query shelf_classes", source=source_dir, output=source_dir)
    assert "exists already" in capsys.readouterr().err
