"""ETL jobs: data loads, table maintenance and model builds."""
