"""Query plans over the job's tables and the publish jobs that write them."""
