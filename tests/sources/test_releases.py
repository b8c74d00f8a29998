import datetime

import pytest

from marketmill import filesystem
from marketmill.sources.releases import ReleaseStore


def write(draft, value, *names):
    for name in names:
        draft.folder.replace_table(name, draft.folder.spark.range(value, value + 1))
    return draft


def values(release):
    return {name: release.read_table(name).first().id for name in release.results}


def test_releases_are_published_atomically(output, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    releases = ReleaseStore(output)
    first_draft = write(releases.begin(), 1, "scores", "ranking", "extra")
    with pytest.raises(FileNotFoundError):
        releases.current()
    first_release = first_draft.publish(day=datetime.date(2012, 3, 8))
    assert (first_release.number, first_release.settings) == (1, {"day": "2012-03-08"})

    failed_draft = write(releases.begin(), 2, "scores")
    assert values(releases.current()) == {"extra": 1, "ranking": 1, "scores": 1}
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(filesystem, "publish", interrupt)
        write(failed_draft, 2, "ranking").publish()
    assert releases.current() == first_release and releases.obsolete_runs(keep=1) == []

    write(releases.begin(), 3, "scores", "ranking").publish()
    assert values(releases.current()) == {"ranking": 3, "scores": 3}
    assert values(first_release) == {"extra": 1, "ranking": 1, "scores": 1}
    with pytest.raises(KeyError):
        releases.current().read_table("extra")
    assert releases.obsolete_runs() == [failed_draft.folder.path]
    assert releases.obsolete_runs(keep=1) == [
        first_release.folder.path,
        failed_draft.folder.path,
    ]


def test_superseded_draft_cannot_be_published(output):
    releases = ReleaseStore(output)
    stale_draft = write(releases.begin(), 1, "ranking")
    write(releases.begin(), 2, "ranking").publish()
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert values(releases.current()) == {"ranking": 2}
