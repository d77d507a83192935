"""DataFrame operators: fleet, receipt pricing, costs, dispatch, reports and checks."""
