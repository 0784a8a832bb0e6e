"""Statistical and predictive models fitted on cleaned records."""
