"""Reading command logs and specs, and saving, loading and dropping sketches."""
