"""Tests for loading published tables into the catalog and a database."""

import re
import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from claimbook.sources.published import INSURERS
from tests.support import tax_id, create_zip

REGISTRY_ENTRIES_SCHEMA = (
    "registro_ans string, cnpj string, razao_social string, uf string"
)
ALFA = ("000001", tax_id(1), "ALFA", "SP")


@pytest.mark.skipif(not shutil.which("javac"), reason="the stub needs a Java compiler")
def test_creates_missing_database_with_jdbc_driver_from_spark_jars(tmp_path):
    """Run in a subprocess because ``spark.jars`` is read at JVM startup."""
    tests_dir = Path(__file__).parent
    subprocess.run(
        ["javac", "-d", tmp_path, tests_dir / "StubJdbc.java"], check=True, timeout=120
    )
    jar = tmp_path / "stub.jar"
    jar.write_bytes(
        create_zip(
            *((file.name, file.read_bytes()) for file in tmp_path.glob("*.class"))
        )
    )
    script = f"""
from claimbook.session import build_session
from claimbook.sources.jdbc import SqlDatabase
from claimbook.sources.published import INSURERS

spark = build_session(settings={{"spark.master": "local[1]", "spark.jars": "{jar}"}})
database = SqlDatabase(spark, "jdbc:stub:/claims", {{"driver": "StubJdbc"}}, "jdbc:stub:/admin")
database.replace(INSURERS, spark.sql("SELECT '1', '2', 'A', 'SP'").toDF(*INSURERS.columns))
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tests_dir.parent,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
    statements = re.findall(r"executed (.*)", result.stderr.decode())
    assert statements[0] == 'on jdbc:stub:/admin: CREATE DATABASE "claims"'
    assert any(
        "claims: INSERT INTO operadoras SELECT" in statement for statement in statements
    )
