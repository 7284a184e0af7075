"""Bronze, Silver and Gold jobs, their incremental variants and the workflow that runs them."""
