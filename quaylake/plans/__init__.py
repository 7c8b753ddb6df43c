"""Multi-stage plans: years from landed text to silver, validated loads into
the fact tables, and the all-years run with its report."""
