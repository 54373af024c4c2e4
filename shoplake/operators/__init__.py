"""Query logic over DataFrames: order marts, RFV, store sales, reports, geo, quality checks, versions and models."""
