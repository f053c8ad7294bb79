"""Output writers and the tables maintained by the jobs."""
