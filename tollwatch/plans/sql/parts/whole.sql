try_cast(trunc({{number(@1)}}) AS @2)
