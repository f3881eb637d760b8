{{value_by(paese_destinazione)}}
