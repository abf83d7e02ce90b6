"""Declared schemas of the raw tables.

Stream sources need a fixed schema, and batch readers use the same one so a
file with drifted types fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CHANGE_COLUMNS = "_change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP"

DDL = {
    "state_lookup": "state_code STRING, state_name STRING, region STRING",
    "agents": (
        "agent_id STRING, first_name STRING, last_name STRING, email STRING, agent_type STRING, "
        "agent_status STRING, hire_date DATE, license_number STRING, territory_code STRING, "
        "territory_type STRING, region_code STRING, reports_to_agent_id STRING, "
        "ytd_policies_written INT, ytd_premium_volume DECIMAL(15,2), retention_rate DECIMAL(5,2), "
        "performance_rating DOUBLE, commission_rate DECIMAL(5,4), licensed_states STRING, "
        + CHANGE_COLUMNS
    ),
    "policyholders": (
        "customer_id STRING, first_name STRING, last_name STRING, date_of_birth DATE, ssn STRING, "
        "email STRING, phone STRING, address_line1 STRING, address_line2 STRING, city STRING, "
        "state_code STRING, zip_code STRING, credit_score INT, annual_income DECIMAL(15,2), "
        "customer_segment STRING, customer_since_date DATE, customer_status STRING, "
        "assigned_agent_id STRING, assigned_region STRING, risk_profile STRING, branch_id STRING, "
        "fraud_flag BOOLEAN, source_system STRING, ingestion_timestamp TIMESTAMP, " + CHANGE_COLUMNS
    ),
    "policies": (
        "policy_id STRING, policy_number STRING, customer_id STRING, policy_type STRING, "
        "product_line STRING, policy_status STRING, effective_date DATE, expiration_date DATE, "
        "cancellation_date DATE, cancellation_reason STRING, is_renewal BOOLEAN, "
        "annual_premium DECIMAL(12,2), premium_payment_status STRING, coverage_amount DECIMAL(15,2), "
        "deductible_amount DECIMAL(10,2), writing_agent_id STRING, servicing_agent_id STRING, "
        "underwriter_id STRING, state_code STRING, commission_rate DECIMAL(5,4), vehicle_year INT, "
        + CHANGE_COLUMNS
    ),
    "claims": (
        "claim_id STRING, claim_number STRING, policy_id STRING, customer_id STRING, claim_type STRING, "
        "loss_type STRING, claim_status STRING, loss_date TIMESTAMP, report_date TIMESTAMP, "
        "closed_date TIMESTAMP, loss_location_state STRING, claimed_amount DECIMAL(15,2), "
        "reserved_amount DECIMAL(15,2), paid_amount DECIMAL(15,2), deductible_amount DECIMAL(10,2), "
        "assigned_adjuster_id STRING, repair_shop_id STRING, siu_referral BOOLEAN, "
        "fraud_score DECIMAL(5,2), days_open INT, injury_count INT, has_fatality BOOLEAN, "
        "claim_description STRING, " + CHANGE_COLUMNS
    ),
    "payments": (
        "payment_id STRING, policy_id STRING, claim_id STRING, customer_id STRING, "
        "payment_amount DECIMAL(15,2), payment_method STRING, payment_status STRING, "
        "payment_date DATE, payment_due_date DATE, days_overdue INT, payment_reason STRING, "
        "payment_frequency STRING, payment_processor_id STRING, payment_gateway_id STRING, "
        "is_auto_pay BOOLEAN, " + CHANGE_COLUMNS
    ),
    "telematics_readings": (
        "device_id STRING, policy_id STRING, customer_id STRING, vehicle_id STRING, trip_id STRING, "
        "timestamp TIMESTAMP, latitude DOUBLE, longitude DOUBLE, speed_mph DOUBLE, "
        "acceleration_g DOUBLE, braking_force_g DOUBLE, steering_angle DOUBLE, fuel_level_pct DOUBLE, "
        "engine_rpm INT, mileage_total INT, is_night_driving BOOLEAN, weather_condition STRING, "
        "road_type STRING, arrival_timestamp TIMESTAMP"
    ),
    "role_grants": (
        "grant_id BIGINT, user_id STRING, user_email STRING, role STRING, region STRING, "
        "state_code STRING, branch_id STRING, agent_id STRING, effective_date DATE, "
        "expiration_date DATE, is_active BOOLEAN"
    ),
    "access_log": (
        "access_id BIGINT, access_timestamp TIMESTAMP, user_id STRING, user_role STRING, "
        "data_type STRING, table_name STRING, column_name STRING, record_count BIGINT, "
        "access_purpose STRING, was_masked BOOLEAN, operation_status STRING, "
        "execution_time_ms BIGINT, is_anomaly BOOLEAN"
    ),
    "login_events": (
        "auth_id BIGINT, auth_timestamp TIMESTAMP, user_id STRING, auth_status STRING, "
        "failure_reason STRING, source_ip STRING, risk_assessment_score INT"
    ),
    "privacy_requests": (
        "request_id BIGINT, request_date TIMESTAMP, request_type STRING, data_subject_id STRING, "
        "status STRING, due_date DATE, completion_date TIMESTAMP, correction_field STRING, "
        "correction_value STRING"
    ),
    "job_runs": (
        "run_id BIGINT, job_name STRING, life_cycle_state STRING, result_state STRING, "
        "start_time TIMESTAMP, duration_seconds DOUBLE, num_workers INT, cluster_id STRING"
    ),
    "cluster_events": "event_id BIGINT, cluster_id STRING, event_time TIMESTAMP, event_type STRING, num_workers INT",
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(DDL[name])


def conform(df, name: str, defaults: dict | None = None):
    """Cast a frame to the declared schema of ``name``: declared columns in
    order, each cast to its type; missing columns are NULL unless a default
    Column or value is given."""
    from pyspark.sql import functions as F
    defaults = defaults or {}
    cols = []
    for field in schema_of(name).fields:
        if field.name in df.columns:
            col = F.col(f"`{field.name}`").cast(field.dataType)
            if field.name in defaults:
                dflt = defaults[field.name]
                col = F.coalesce(col, dflt if isinstance(dflt, F.Column) else F.lit(dflt).cast(field.dataType))
        elif field.name in defaults:
            dflt = defaults[field.name]
            col = (dflt if isinstance(dflt, F.Column) else F.lit(dflt)).cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
