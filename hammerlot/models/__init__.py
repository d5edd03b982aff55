"""Models trained on the site's historical data, mostly with Spark ML."""
