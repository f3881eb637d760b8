{{value_by(routing_dest)}}
