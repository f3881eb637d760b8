{{value_by(carrier_out)}}
