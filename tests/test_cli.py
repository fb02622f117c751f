from cardledger import cli


def test_run_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "balances")
    assert cli.main(["run", "account_balances", "--base", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/card_accounts.parquet").count()
