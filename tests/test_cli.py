"""The command line lists reports and prints one."""

from __future__ import annotations

from mercato.__main__ import main, reports


def test_list_names_every_business_report():
    names = set(reports())
    assert {"monthly_revenue_growth", "payment_method_breakdown", "audit_not_null", "rfm_segments"} <= names


def test_report_command_prints_a_report(spark, sf01, capsys):
    assert main(["report", "delivery_rates", "--tables", sf01]) == 0
    assert "on_time_dlvry_pct" in capsys.readouterr().out


def test_stream_command_processes_a_feed_once(spark, sf01, tmp_path):
    feed = str(tmp_path / "feed")
    spark.read.parquet(f"{sf01}/purchase_orders.parquet").write.parquet(feed)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    assert main(["stream", "late_delivery_alerts", "--feed", feed, "--out", out, "--checkpoint", checkpoint, "--once"]) == 0
    assert spark.read.parquet(out).count() > 0
