to_timestamp(floor(epoch_ms(@1) / (@2 * 1000.0)) * @2)
