from deskmill.cli import main

main()
