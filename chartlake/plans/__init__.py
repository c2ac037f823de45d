"""Jobs: each builds one table or report as a lazy DataFrame over the landed data."""
