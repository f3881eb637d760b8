"""Result stores. Writes are idempotent: replaying a batch does not change what readers see."""
