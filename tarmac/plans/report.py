"""Whole runs: the exploratory report and the modelling run.

Both first write the current flights once as a parquet table in the run's
folder, cutting lineage: every later summary or model reads that table with
column pruning and filter pushdown instead of deduplicating the deliveries
again.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.modeling import features as mf
from tarmac.plans import exploration as ex
from tarmac.plans import features as fe
from tarmac.plans import modelling as md
from tarmac.plans import profiles as pr
from tarmac.plans.common import load_current_flights
from tarmac.session import artifact_path, gathered

# Report tables computed from the current flights, by output name.
CURRENT_FLIGHT_REPORTS = {
    "count_by_dimension": ex.count_by_dimension,
    "top_carriers_share": ex.top_carriers_share,
    "group_size_summary": ex.group_size_summary,
    "departure_status_shares": ex.departure_status_shares,
    "delay_conditional_rates": ex.delay_conditional_rates,
    "top_k_origins": ex.top_k_origins,
    "mean_delay_by_carrier": ex.mean_delay_by_carrier,
    "mean_delay_by_carrier_weekday": ex.mean_delay_by_carrier_weekday,
    "route_delay_summary": ex.route_delay_summary,
    "origin_delay_stats": ex.origin_delay_stats,
    "worst_origins_with_ties": ex.worst_origins_with_ties,
    "column_center_stats": ex.column_center_stats,
    "delay_rate_by_daypart": ex.delay_rate_by_daypart,
    "long_delays_by_daypart": ex.long_delays_by_daypart,
    "late_aircraft_impact": ex.late_aircraft_impact,
    "yearly_delay_trend": ex.yearly_delay_trend,
    "monthly_delay_trend": ex.monthly_delay_trend,
    "hourly_arrival_delay": ex.hourly_arrival_delay,
    "next_hour_delay": ex.next_hour_delay,
    "carrier_monthly_ontime_rate": ex.carrier_monthly_ontime_rate,
    "correlation_matrix": pr.correlation_matrix,
    "correlation_ranking": pr.correlation_ranking,
    "skewness_profile": pr.skewness_profile,
    "density": pr.density,
    "density_by_group": pr.density_by_group,
    "joint_histogram": pr.joint_histogram,
    "histogram_by_group": pr.histogram_by_group,
    "smoothed_delay_by_hour": pr.smoothed_delay_by_hour,
    "cancellation_rates": ex.cancellation_rates,
    "delay_cause_shares": ex.delay_cause_shares,
    "route_delay_quantiles": ex.route_delay_quantiles,
}

# Report tables computed from the raw deliveries.
RAW_REPORTS = {
    "column_null_counts": fe.column_null_counts,
    "delivery_quality_report": ex.delivery_quality_report,
}


def write_current_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the folder's current flights once, partitioned by year, and read them back."""
    current = gathered(load_current_flights(spark, data_dir), "YEAR")
    current.write.mode("errorifexists").partitionBy("YEAR").parquet(path)
    return spark.read.parquet(path)


def exploratory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Write every exploratory summary as a parquet table; return an index of table, rows and path.

    The summaries are independent jobs over the written current table, so
    ``parallelism`` of them run at once.
    """
    out_dir = out_dir or artifact_path(spark, "exploratory-report")
    current = write_current_table(spark, data_dir, os.path.join(out_dir, "current_flights"))
    jobs = {name: (job, current) for name, job in CURRENT_FLIGHT_REPORTS.items()}
    jobs.update({name: (job, None) for name, job in RAW_REPORTS.items()})

    def run(name: str) -> tuple[str, int, str]:
        job, flights = jobs[name]
        path = os.path.join(out_dir, name)
        table = job(spark, data_dir, flights=flights) if flights is not None else job(spark, data_dir)
        table.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(run, list(jobs)))
    return spark.createDataFrame(written, "table string, rows bigint, path string")


def modelling_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare features, tune the forest, fit the best setting, score validation, report importances.

    Writes the modelling table, the tuning results, the fitted model, the
    validation predictions and the importances under ``out_dir``; returns
    one row per reported metric.
    """
    out_dir = out_dir or artifact_path(spark, "modelling-run")
    table_path = os.path.join(out_dir, "model_table")
    md.model_table(spark, data_dir).write.mode("errorifexists").partitionBy("split").parquet(table_path)
    table = spark.read.parquet(table_path)

    rows = mf.model_rows(table, mf.TUNING_INPUTS, "training")
    tuning = md.with_folds(mf.assemble(rows, mf.TUNING_FEATURES), 5, md.FOLD_SEED)
    search = md.tune_forest(tuning)
    search.table.write.mode("errorifexists").parquet(os.path.join(out_dir, "forest_grid_search"))
    best = search.table.filter(F.col("best")).first()

    fitted = md.fit_final_forest(
        table, best.num_trees, best.max_depth, model_path=os.path.join(out_dir, "final_forest_model")
    )
    fitted.importances.write.mode("errorifexists").parquet(os.path.join(out_dir, "feature_importance"))
    fitted.validation.select(*md.FLIGHT_KEY, "ARR_DELAY", "prediction").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "validation_predictions")
    )
    baseline = fitted.validation.agg(
        F.sqrt(F.avg(F.pow(F.col("label") - F.lit(fitted.training_mean), 2.0)))
    ).first()[0]
    metrics = [
        ("best_num_trees", float(best.num_trees)),
        ("best_max_depth", float(best.max_depth)),
        ("best_cv_rmse", float(best.mean_rmse)),
        ("validation_rmse", float(fitted.validation_rmse)),
        ("validation_rmse_of_training_mean", float(baseline)),
        ("training_mean_arr_delay", float(fitted.training_mean)),
    ]
    return spark.createDataFrame(metrics, "metric string, value double")
