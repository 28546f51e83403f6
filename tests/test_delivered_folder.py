"""Checks of a real folder of delivered files, and the job runner as a process of its own."""

import os
import subprocess
import sys

import pyspark
import pytest

import velotab
from velotab.plans import ingest_jobs, submit
from velotab.schema import EXPECTED_HEADERS

HEADER = ",".join(EXPECTED_HEADERS)
ROW = ",".join(["x"] * 17)
MARK = b"\xef\xbb\xbf"

#: Made-up deliveries: path below the folder, bytes.
FILES = {
    "landing/z/2025/a+b 100%_2501.csv": MARK + f"{HEADER}\n{ROW}\n{ROW}\n".encode(),
    "landing/z/2025/no end_2502.csv": f"{HEADER}\n{ROW}".encode(),
    "landing/z/2025/marked, no end_2503.csv": MARK + f"{HEADER}\n{ROW}".encode(),
    "landing/z/2017/기록_1701.csv": f"{HEADER}\r\n{ROW}\r\n\r\nx,y\r\n".encode("cp949"),
    "landing/z/2025/long_2504.csv": f"{HEADER}\n{'가' * 900}{ROW}\n".encode(),
    "landing/z/2025/header only_2505.csv": f"{HEADER}\n".encode(),
    "landing/z/2025/wrong_2401.csv": f"{HEADER}\n{ROW}\n".encode(),
    "landing/z/2025/empty_2506.csv": b"",
    "landing/z/2025/notes.txt": b"not a delivery",
}


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    for path, content in FILES.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def test_intake_report_states_every_file_and_the_verdict_fails(spark, delivered):
    report = ingest_jobs.delivery_intake_report(spark, delivered)
    got = {r.file_path.rsplit("/", 1)[1]: (r.status, r.encoding, r.has_bom, r.header_ok, r.data_rows, r.bad_rows, r.ok) for r in report.collect()}
    assert got == {
        "a+b 100%_2501.csv": ("ok", "utf-8-sig", True, True, 2, 0, True),
        "no end_2502.csv": ("ok", "utf-8-sig", False, True, 1, 0, True),
        "marked, no end_2503.csv": ("ok", "utf-8-sig", True, True, 1, 0, True),
        "기록_1701.csv": ("ok", "cp949", False, True, 3, 2, False),
        "long_2504.csv": ("ok", "utf-8-sig", False, True, 1, 0, True),
        "header only_2505.csv": ("ok", "utf-8-sig", False, True, 0, 0, False),
        "wrong_2401.csv": ("wrong_year", "utf-8-sig", False, True, 1, 0, False),
        "empty_2506.csv": ("ok", None, False, False, 0, 0, False),
    }
    with pytest.raises(ingest_jobs.DeliveryValidationError, match="4 of 8"):
        ingest_jobs.require_sound_delivery(report)
    ingest_jobs.require_sound_delivery(report.where("ok"))
    with pytest.raises(ingest_jobs.DeliveryValidationError):
        ingest_jobs.require_sound_delivery(report.where("false"))


@pytest.mark.parametrize("encoding", ["cp949", "utf-8-sig"])
def test_runner_samples_the_largest_file_in_its_encoding(spark, scratch, encoding):
    folder = f"{scratch}/landing/z/2025"
    os.makedirs(folder)
    with open(f"{folder}/기록 a_2501.csv", "w", encoding=encoding, newline="") as f:
        f.write(f"{HEADER}\r\n똠북 주민센터\r\n끝\r\n")
    submit.main(["extract-sample", "--folder", scratch, "--output", f"{scratch}/sample", "--rows", "1"], spark)
    assert [r.value for r in spark.read.text(f"{scratch}/sample").collect()] == [HEADER, "똠북 주민센터"]


def test_runner_prepares_only_complete_years(spark, scratch):
    folder = f"{scratch}/in/landing/z/2025"
    os.makedirs(folder)
    for month in range(1, 13):
        if month == 12:
            with pytest.raises(ingest_jobs.YearRejectedError):
                submit.main(["prepare-year", "--folder", f"{scratch}/in", "--year", "2025", "--output", f"{scratch}/map"], spark)
        with open(f"{folder}/a_25{month:02d}.csv", "w") as f:
            f.write(f"{HEADER}\n{ROW}\n")
    submit.main(["prepare-year", "--folder", f"{scratch}/in", "--year", "2025", "--output", f"{scratch}/map"], spark)
    mapped = spark.read.option("header", "true").csv(f"{scratch}/map")
    assert mapped.where("file_path = 'landing/z/2025/a_2503.csv' and canonical_name = 'trips_2025_03.csv'").count() == 1 and mapped.count() == 12


def _submit(folder, *arguments):
    """Run a job with spark-submit from ``folder``, the package packed as the README says."""
    package = os.path.dirname(os.path.abspath(velotab.__file__))
    archive = f"{folder}/velotab.zip"
    if not os.path.exists(archive):
        import shutil

        shutil.make_archive(archive[:-4], "zip", os.path.dirname(package), "velotab")
    command = [f"{os.path.dirname(pyspark.__file__)}/bin/spark-submit", "--master", "local[2]", "--conf", "spark.ui.enabled=false"]
    environment = {**os.environ, "PYSPARK_PYTHON": sys.executable, "PYTHONPATH": ""}
    run = [*command, "--py-files", archive, f"{package}/plans/submit.py", *arguments]
    return subprocess.run(run, cwd=folder, env=environment, capture_output=True, text=True, timeout=300)


def test_runner_inspects_a_folder_from_anywhere(delivered, scratch):
    done = _submit(scratch, "inspect-delivery", "--folder", delivered, "--findings", f"{scratch}/findings")
    assert done.returncode != 0 and "4 of 8 delivered files are not ok" in done.stderr + done.stdout
    assert os.path.exists(f"{scratch}/findings/_SUCCESS")
    good = _submit(scratch, "inspect-delivery", "--folder", f"{delivered}/landing/z/2017", "--findings", f"{scratch}/more")
    assert "1 of 1 delivered files are not ok" in good.stderr + good.stdout
