"""Search autocomplete: labels, suggestions and zero-result searches."""
